"""How many different members an item reached in any period, from one small sketch a day.

The sketches are HyperLogLog counters: they merge, so that a member of several days
counts once, and no old event is read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: 2^13 registers: counts of merged sketches are off by 1.2 % on average.
PRECISION = 13


def utc_day(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def daily_audiences(events: DataFrame, item: str, member: str, time: str) -> DataFrame:
    """``item, day, audience``: a sketch of each item's members on each UTC day. Rows without a time are left out."""
    days = events.where(F.col(time).isNotNull()).select(item, member, utc_day(F.col(time)).alias("day"))
    return days.groupBy(item, "day").agg(F.hll_sketch_agg(member, PRECISION).alias("audience"))


def audiences_by_week(daily: DataFrame, item: str) -> DataFrame:
    """``item, period_end, users_7d, users_28d, users_365d`` for each week, Monday to Sunday, with an event of the item.

    ``period_end`` is the week's Sunday. A year is 52 weeks and the Sunday before them. An
    item has one row a week, so its window stays small however many members it has.
    """
    number = F.unix_date("day")
    week = F.floor((number + 3) / 7).cast("int")  # day 0 was a Thursday
    sunday = F.when(F.pmod(number + 3, F.lit(7)) == 6, F.col("audience"))
    weekly = daily.groupBy(item, week.alias("week")).agg(
        F.hll_union_agg("audience").alias("audience"), F.first(sunday, ignorenulls=True).alias("sunday")
    )
    by_week = Window.partitionBy(item).orderBy("week")
    month = F.hll_union_agg("audience").over(by_week.rangeBetween(-3, 0))
    weeks = F.hll_union_agg("audience").over(by_week.rangeBetween(-51, 0))
    day_before = F.first("sunday").over(by_week.rangeBetween(-52, -52))
    periods = weekly.select(item, "week", "audience", month.alias("month"), weeks.alias("weeks"), day_before.alias("day_before"))
    year = F.when(F.col("day_before").isNull(), F.col("weeks")).otherwise(F.hll_union("weeks", "day_before"))
    return periods.select(
        item,
        F.date_from_unix_date(F.col("week") * 7 + 3).alias("period_end"),
        F.hll_sketch_estimate("audience").alias("users_7d"),
        F.hll_sketch_estimate("month").alias("users_28d"),
        F.hll_sketch_estimate(year).alias("users_365d"),
    )
