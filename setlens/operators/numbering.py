"""Integers that stand for names, so that large tables of pairs stay small."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS = 1024


def numbered(names: DataFrame) -> DataFrame:
    """``name, no`` with a different integer for each name, without putting all names in one task."""
    bucket = F.pmod(F.xxhash64("name"), F.lit(_BUCKETS))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("name")) - 1
    return names.distinct().withColumn("bucket", bucket).select("name", (place * _BUCKETS + F.col("bucket")).cast("int").alias("no"))
