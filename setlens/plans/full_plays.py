"""The full play log, with times, ids and tracks, from raw tab-separated log files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlens.plans.raw_logs import listen_lines
from setlens.storage import new_run_dir

PLAY = ("user_id", "played_at", "artist_mbid", "artist_name", "track_mbid", "track_name")
BYTE_ORDER_MARK = "\ufeff"
UTC_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

RAW_PLAY_LOG_JOB_SQL = r"""
WITH lines AS (
    SELECT regexp_replace(CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END, '\r\z', '') AS line
    FROM listen_lines
), fields AS (SELECT string_split(line, chr(9)) AS f FROM lines)
SELECT DISTINCT f[1] AS user_id, try_cast(f[2] AS TIMESTAMPTZ) AS played_at, nullif(f[3], '') AS artist_mbid,
       f[4] AS artist_name, nullif(f[5], '') AS track_mbid, f[6] AS track_name
FROM fields
WHERE len(f) >= 6 AND array_to_string(f[7:], '') = '' AND f[4] || f[5] || f[6] <> ''
  AND regexp_full_match(f[2], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') AND try_cast(f[2] AS TIMESTAMPTZ) IS NOT NULL
"""


@dataclass
class LoadedPlays:
    plays: DataFrame
    rejected: DataFrame


def load_full_plays(lines: DataFrame, folder: str) -> LoadedPlays:
    """Parses ``lines`` (file_name, line_no, line) into the tables ``plays`` and ``rejected`` of the new ``folder``.

    A line has six fields, more only if these are empty: user, time in UTC, artist id and
    name, track id and name. Empty ids become null. Equal lines are one play, also across files.
    A rejected line keeps its file, number and text, with the reason: ``fields``, ``time``, or
    ``names`` if nothing says what was played. A byte-order mark before the first line and a carriage
    return after any line are removed first.
    """
    spark = lines.sparkSession
    marked = (F.col("line_no") == 1) & F.col("line").startswith(BYTE_ORDER_MARK)
    text = F.when(marked, F.substring("line", 2, 1 << 30)).otherwise(F.col("line"))
    split = lines.select("file_name", "line_no", "line", F.split(F.regexp_replace(text, r"\r\z", ""), "\t", -1).alias("f"))
    field = [F.get("f", i) for i in range(6)]
    beyond = F.array_join(F.slice("f", 7, F.greatest(F.size("f"), F.lit(1))), "")
    time = F.when(field[1].rlike(UTC_TIME), field[1].try_cast("timestamp"))
    reason = (
        F.when(F.col("line").isNull() | (F.size("f") < 6) | (beyond != ""), "fields")
        .when(time.isNull(), "time")
        .when(F.concat(*field[3:]) == "", "names")
    )
    values = [field[0], time, F.nullif(field[2], F.lit("")), field[3], F.nullif(field[4], F.lit("")), field[5]]
    parsed = split.select("file_name", "line_no", "line", reason.alias("reason"), *[v.alias(c) for v, c in zip(values, PLAY)])
    parsed = parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))).withColumn("accepted", F.col("reason").isNull())
    parsed.write.partitionBy("accepted").parquet(f"{folder}/parsed")
    read = spark.read.schema(parsed.schema).parquet(f"{folder}/parsed")
    read.where("accepted").select(*PLAY).distinct().write.parquet(f"{folder}/plays")
    read.where("NOT accepted").select("file_name", "line_no", "line", "reason").write.parquet(f"{folder}/rejected")
    return LoadedPlays(spark.read.parquet(f"{folder}/plays"), spark.read.parquet(f"{folder}/rejected"))


def raw_play_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every play of the raw log files once, with its time, ids and names."""
    return load_full_plays(listen_lines(spark, folder), new_run_dir(spark, "full-plays")).plays
