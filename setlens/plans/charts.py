"""Cleaned plays and the weekly artist charts made from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setlens.sources.tables import read_table

CHART_LENGTH = 100

CLEAN_PLAY_LOG_JOB_SQL = """
WITH senders AS (
    SELECT artist_name, artist_mbid, count(DISTINCT user_id) AS n
    FROM listens WHERE artist_mbid IS NOT NULL GROUP BY ALL
), usual AS (
    SELECT artist_name, artist_mbid FROM senders
    QUALIFY row_number() OVER (PARTITION BY artist_name ORDER BY n DESC, artist_mbid) = 1
), filled AS (
    SELECT l.* REPLACE (coalesce(l.artist_mbid, u.artist_mbid) AS artist_mbid)
    FROM listens l LEFT JOIN usual u ON l.artist_name = u.artist_name
)
SELECT f.user_id, f.played_at, f.artist_mbid, coalesce(a.artist_name, f.artist_name) AS artist_name,
       f.track_mbid, f.track_name, min(f.received_at) AS received_at
FROM filled f LEFT JOIN artists a ON f.artist_mbid = a.artist_mbid
GROUP BY ALL
"""

WEEKLY_ARTIST_CHARTS_SQL = f"""
WITH plays AS ({CLEAN_PLAY_LOG_JOB_SQL}), counted AS (
    SELECT CAST(date_trunc('week', make_timestamp(epoch_us(played_at))) AS DATE) AS week_start, artist_name,
           count(DISTINCT user_id) AS n_users, count(*) AS n_plays
    FROM plays GROUP BY ALL
), charts AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY week_start ORDER BY n_users DESC, n_plays DESC, artist_name) AS INTEGER) AS rank
    FROM counted QUALIFY rank <= {CHART_LENGTH}
)
SELECT c.week_start, c.rank, c.artist_name, c.n_users, c.n_plays, p.rank AS previous_rank
FROM charts c LEFT JOIN charts p
  ON p.artist_name = c.artist_name AND p.week_start + 7 = c.week_start
"""


def clean_plays(listens: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per play, with missing artist ids filled in and catalogued names.

    A missing id becomes the one that most users sent with the same name, ties to
    the smallest. Rows that then differ only in ``received_at`` are one play,
    received at the earliest of these times.
    """
    with_id, without_id = listens.where("artist_mbid IS NOT NULL"), listens.where("artist_mbid IS NULL")
    # Counting distinct users in two steps spreads a popular artist over many tasks.
    senders = with_id.select("artist_name", "artist_mbid", "user_id").distinct().groupBy("artist_name", "artist_mbid").count()
    usual = senders.groupBy("artist_name").agg(F.min(F.struct(-F.col("count"), "artist_mbid")).alias("best"))
    filled = without_id.drop("artist_mbid").join(usual, "artist_name", "left").withColumn("artist_mbid", F.col("best.artist_mbid"))
    names = artists.select("artist_mbid", F.col("artist_name").alias("catalogued"))
    named = (
        with_id.unionByName(filled.select(*listens.columns))
        .join(names, "artist_mbid", "left")
        .withColumn("artist_name", F.coalesce("catalogued", "artist_name"))
    )
    play = [c for c in listens.columns if c != "received_at"]
    return named.groupBy(*play).agg(F.min("received_at").alias("received_at")).select(*listens.columns)


def weekly_charts(plays: DataFrame, length: int = CHART_LENGTH) -> DataFrame:
    """The ``length`` artists with most listeners of every week, Monday to Sunday in UTC.

    Ties go to the artist with more plays, then to the smaller name. ``previous_rank``
    is the artist's rank in the chart of the week before, if it has one there.
    """
    day = F.floor(F.unix_micros("played_at") / F.lit(86_400_000_000)).cast("int")
    monday = F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))  # day 0 was a Thursday
    by_user = plays.groupBy(monday.alias("week_start"), "artist_name", "user_id").agg(F.count(F.lit(1)).alias("n"))
    counted = by_user.groupBy("week_start", "artist_name").agg(F.count("user_id").alias("n_users"), F.sum("n").alias("n_plays"))
    order = Window.partitionBy("week_start").orderBy(F.desc("n_users"), F.desc("n_plays"), "artist_name")
    charts = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= length)
    # Charts are short, so an artist's weeks are put in order instead of joining all charts to themselves.
    last = Window.partitionBy("artist_name").orderBy("week_start")
    week_before = F.lag("week_start").over(last) == F.date_sub("week_start", 7)
    previous = F.when(F.col("artist_name").isNotNull() & week_before, F.lag("rank").over(last))
    return charts.select("week_start", "rank", "artist_name", "n_users", "n_plays", previous.alias("previous_rank"))


def clean_play_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """The play log cleaned for analysis."""
    return clean_plays(read_table(spark, folder, "listens"), read_table(spark, folder, "artists"))


def weekly_artist_charts(spark: SparkSession, folder: str) -> DataFrame:
    """The most widely heard artists of every week, from cleaned plays."""
    return weekly_charts(clean_play_log_job(spark, folder))
