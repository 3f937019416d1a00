"""Joins that broadcast a side only after counting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sized(saved: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """``saved``, a stored table of a few narrow columns, marked for broadcast if it has few rows.

    A larger one is returned as it is and joined over a shuffle.
    """
    return F.broadcast(saved) if saved.count() <= max_rows else saved
