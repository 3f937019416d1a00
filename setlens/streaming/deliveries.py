"""Loading log files that arrive in pieces, each line once, with restarts.

A delivery brings a range of lines of a file. Pieces come late, out of order, again or
never. Each run appends the lines of all deliveries that no earlier run has finished, and
then appends one row of progress. A run that stops part way leaves rows without progress:
readers ignore them, and the next run loads the same deliveries again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlens.sources.play_log import parse_play_lines
from setlens.storage import path_exists

#: Lines and deliveries meet in blocks of so many lines.
BLOCK = 1024
PLACE = "struct<delivered_at:timestamp,delivery_id:bigint>"
PROGRESS = f"run int, after {PLACE}, upto {PLACE}"
LOADED = f"file_name string, line_no bigint, line string, user_id string, artist_name string, place {PLACE}, run int, accepted boolean"


def read_progress(spark: SparkSession, table: str) -> DataFrame:
    """``run, after, upto``: which deliveries, by time and id, each finished run has loaded."""
    path = f"{table}/progress"
    return spark.read.schema(PROGRESS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], PROGRESS)


def write_delivered(lines: DataFrame, deliveries: DataFrame, table: str, run: int) -> None:
    """Appends each line that ``deliveries`` bring, with the first delivery to bring it."""
    blocks = F.sequence(F.floor(F.col("first_line") / BLOCK), F.floor(F.col("last_line") / BLOCK))
    pieces = deliveries.where("first_line <= last_line").select(
        "file_name", "first_line", "last_line", F.struct("delivered_at", "delivery_id").alias("place"), F.explode(blocks).alias("_block")
    )
    brought = lines.withColumn("_block", F.floor(F.col("line_no") / BLOCK)).join(pieces, ["file_name", "_block"])
    brought = brought.where(F.col("line_no").between(F.col("first_line"), F.col("last_line")))
    first = brought.groupBy("file_name", "line_no", "line").agg(F.min("place").alias("place"))
    parsed = parse_play_lines(first, keep=("file_name", "line_no", "place"))
    rows = parsed.accepted.withColumn("accepted", F.lit(True)).unionByName(
        parsed.rejected.withColumn("accepted", F.lit(False)), allowMissingColumns=True
    )
    rows.withColumn("run", F.lit(run)).write.mode("append").partitionBy("accepted").parquet(f"{table}/lines")


def load_deliveries(lines: DataFrame, deliveries: DataFrame, table: str) -> int:
    """Loads all deliveries after the last one that a finished run has loaded, and returns the run's number.

    ``lines`` has ``file_name, line_no, line`` and ``deliveries`` the columns ``delivery_id, file_name,
    first_line, last_line, delivered_at``. They arrive by time, then id.
    """
    place = F.struct("delivered_at", "delivery_id").cast(PLACE)
    last = read_progress(lines.sparkSession, table).agg(F.coalesce(F.max("run"), F.lit(0)).alias("run"), F.max("upto").alias("after"))
    run = last.first().run + 1
    new = deliveries.crossJoin(F.broadcast(last.select("after"))).where(F.col("after").isNull() | (place > F.col("after")))
    write_delivered(lines, new, table, run)
    reached = new.agg(F.max("after").alias("after"), F.max(place).alias("upto"))
    reached.select(F.lit(run).alias("run"), "after", "upto").write.mode("append").parquet(f"{table}/progress")
    return run


def _finished(spark: SparkSession, table: str, accepted: bool) -> DataFrame:
    """Rows of finished runs, each line with the first delivery that brought it."""
    rows = spark.read.schema(LOADED).parquet(f"{table}/lines").where(F.col("accepted") == accepted)
    known = read_progress(spark, table).join(rows, "run").where((F.col("after").isNull() | (F.col("place") > F.col("after"))) & (F.col("place") <= F.col("upto")))
    first = F.min_by(F.struct("line", "user_id", "artist_name", "place.delivery_id", "run"), "place").alias("first")
    return known.groupBy("file_name", "line_no").agg(first).select("file_name", "line_no", "first.*")


def read_delivered_plays(spark: SparkSession, table: str) -> DataFrame:
    """``file_name, line_no, user_id, artist_name, delivery_id, run`` of every accepted line that has arrived."""
    return _finished(spark, table, True).drop("line")


def read_delivered_rejects(spark: SparkSession, table: str) -> DataFrame:
    """``file_name, line_no, line, delivery_id, run`` of every rejected line that has arrived."""
    return _finished(spark, table, False).drop("user_id", "artist_name")
