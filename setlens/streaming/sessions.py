"""Listening sessions from a stream of plays that arrive in any order.

A session is a longest run of a user's plays in which each comes less than 30 minutes
after the one before. Sessions are kept in a change log. A batch joins its plays to the
stored sessions of the same users and writes those that changed; sessions that were
joined into an earlier one are marked as gone. No watermark drops late plays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from setlens.storage import stored
from setlens.streaming.changelog import Changelog
from setlens.streaming.queries import StreamPaths, _finish, _start, table_stream

GAP_MICROS = 30 * 60 * 1_000_000
KEYS = ("user_id", "session_start")
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

LISTENING_SESSIONS_SQL = """
WITH plays AS (SELECT DISTINCT user_id, played_at, artist_mbid, artist_name, track_mbid, track_name FROM listens),
marked AS (
    SELECT *, CASE WHEN played_at - lag(played_at) OVER (PARTITION BY user_id ORDER BY played_at) < INTERVAL 30 MINUTE
                   THEN 0 ELSE 1 END AS opens FROM plays
), numbered AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY played_at) AS session FROM marked)
SELECT user_id, min(played_at) AS session_start, max(played_at) AS session_end,
       count(*) AS n_plays, count(DISTINCT artist_name) AS n_artists
FROM numbered GROUP BY user_id, session
"""


def join_runs(runs: DataFrame, *keys: str, more: tuple[Column, ...] = ()) -> DataFrame:
    """Runs (``user_id, session_start, session_end, n_plays, artists``) joined where less than 30 minutes lie between them.

    ``more`` are further aggregates over the runs that are joined into one.
    """
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.unix_micros("session_start") - F.unix_micros(before) >= GAP_MICROS, F.lit(True))
    marked = runs.withColumn("opens", opens.cast("int"))
    numbered = marked.withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "run").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_plays").alias("n_plays"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("artists")))).alias("artists"),
        *more,
    ).drop("run")


def short_runs(plays: DataFrame) -> DataFrame:
    """Distinct plays of one artist in the same half hour as one run, so that a heavy user's plays spread over many tasks."""
    time = F.unix_micros("played_at")
    runs = plays.groupBy("user_id", (time - F.pmod(time, F.lit(GAP_MICROS))).alias("half_hour"), "artist_name").agg(
        F.min("played_at").alias("session_start"), F.max("played_at").alias("session_end"), F.count(F.lit(1)).alias("n_plays")
    )
    return runs.select(*KEYS, "session_end", "n_plays", F.array_compact(F.array("artist_name")).alias("artists"))


class SessionLog:
    """``foreachBatch`` sink that corrects the stored sessions with a batch of new plays.

    A batch builds on earlier batches only, so one that is repeated after a failure writes the same rows again.
    New runs and known sessions are joined in one pass, which also tells what changed: a session with a new
    run is written, and known ones that now start earlier are marked as gone.
    """

    def __init__(self, path: str):
        self.log = Changelog(path, KEYS)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        new = stored(short_runs(batch), "batch-runs")
        known = self.log.latest(batch.sparkSession, new.withColumn("gone", F.lit(False)).schema, before_epoch=epoch_id)
        known = known.where("NOT gone").drop("gone").join(new.select("user_id").distinct(), "user_id", "left_semi")
        parts = known.withColumn("known_start", F.col("session_start")).unionByName(new.withColumn("known_start", F.lit(None).cast("timestamp")))
        counts = (F.count_if(F.col("known_start").isNull()).alias("n_new"), F.collect_list("known_start").alias("known_starts"))
        changed = join_runs(parts, "user_id", more=counts).where("n_new > 0")

        session = F.struct(*new.columns, F.lit(False).alias("gone"))
        others = F.filter("known_starts", lambda start: start != F.col("session_start"))
        rest = [F.lit(None).cast(new.schema[c].dataType).alias(c) for c in new.columns if c not in KEYS]
        gone = F.transform(others, lambda start: F.struct("user_id", start.alias("session_start"), *rest, F.lit(True).alias("gone")))
        self.log.append(changed.select(F.inline(F.concat(F.array(session), gone))), epoch_id)


def start_sessions(plays: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Keeps sessions current. Rows equal in all columns but ``received_at`` are one play, however far apart they arrive.

    All plays seen so far are kept to know repeated ones, so a new query keeps them on disk, in RocksDB, not in memory.
    """
    distinct = plays.drop("received_at").dropDuplicates()
    conf = plays.sparkSession.conf
    before = {key: conf.get(key, None) for key in STATE_ON_DISK}
    try:  # a query copies the session's settings when it starts
        for key, value in STATE_ON_DISK.items():
            conf.set(key, value)
        return _start(distinct, "append", SessionLog(paths.sink), paths.checkpoint, available_now, "listening_sessions")
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def read_sessions(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """``user_id, session_start, session_end, n_plays, n_artists`` as they are now."""
    current = Changelog(paths.sink, KEYS).latest(spark).where("NOT gone")
    return current.select(*KEYS, "session_end", "n_plays", F.size("artists").cast("bigint").alias("n_artists"))


def streaming_listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's listening sessions after the whole play log has streamed in."""
    paths = StreamPaths.fresh(spark, "streaming_listening_sessions")
    _finish(start_sessions(table_stream(spark, folder, "listens"), paths))
    return read_sessions(spark, paths)
