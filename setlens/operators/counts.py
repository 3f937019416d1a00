"""Counting operators. All are hash aggregations with a map-side partial phase,
so a popular key costs one partial row per input partition, not one per event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def event_counts(df: DataFrame, item: str, out: str = "n") -> DataFrame:
    """Events per item, repeats included."""
    return df.where(F.col(item).isNotNull()).groupBy(item).agg(F.count(F.lit(1)).alias(out))


def listener_counts(df: DataFrame, item: str, member: str) -> DataFrame:
    """Distinct members (``n_users``) and events (``n_plays``) per item.

    Counting per (item, member) first spreads a popular item over many tasks
    and keeps a repeated member from being counted twice.
    """
    per_pair = df.where(F.col(item).isNotNull()).groupBy(item, member).agg(F.count(F.lit(1)).alias("_n"))
    return per_pair.groupBy(item).agg(
        F.count(member).alias("n_users"),
        F.sum("_n").cast("bigint").alias("n_plays"),
    )


def matching_event_total(df: DataFrame, item: str, text: str, out: str = "n") -> DataFrame:
    """One row: events of all items whose name contains ``text`` (case-sensitive)."""
    return df.where(F.col(item).contains(F.lit(text))).agg(F.count(F.lit(1)).alias(out))


def distinct_total(df: DataFrame, column: str):
    """Number of distinct non-null values of a column, as a scalar subquery.

    It is planned with the query that uses it and evaluated once, so no
    separate job or driver round trip is needed.
    """
    return df.where(F.col(column).isNotNull()).select(F.count_distinct(column)).scalar()


def distinct_count(df: DataFrame, column: str) -> int:
    """Number of distinct non-null values of a column (one scalar to the driver)."""
    return df.where(F.col(column).isNotNull()).select(column).distinct().count()
