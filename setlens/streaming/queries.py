"""Streaming queries over a stream of plays or comments.

Each ``start_*`` function takes a streaming DataFrame and returns a running
query that keeps its progress and state in ``checkpoint`` and writes changes
to a :class:`~setlens.streaming.changelog.Changelog` at ``sink``. Restarting
with the same checkpoint resumes where the query stopped, so each input row is
counted once. The matching ``read_*`` functions turn a change log into the
current result. ``run_*`` helpers over a table folder process everything
available and then stop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from setlens.functions.hashing import COMPAT
from setlens.functions.text import space_tokens, text_lines
from setlens.operators import clustering, counts, minhash, sets, similarity
from setlens.plans import clusters as cluster_plans
from setlens.plans import listening
from setlens.sources.tables import read_table
from setlens.storage import is_dir, new_run_dir
from setlens.streaming.changelog import Changelog

ITEM = listening.ITEM
MEMBER = listening.MEMBER


@dataclass
class StreamPaths:
    checkpoint: str
    sink: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamPaths":
        root = new_run_dir(spark, name)
        return cls(f"{root}/checkpoint", f"{root}/changes")


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stream of the table ``<folder>/<name>.parquet``.

    The table may be a folder of part files, where new parts are picked up as
    they arrive, or a single file, which is then one batch.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))


def _start(df: DataFrame, mode: str, sink, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint).queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def _finish(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# ------------------------------------------------------------ play counts


def start_play_counts(plays: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Per-artist play counts; late rows are counted like any other."""
    agg = counts.event_counts(plays, ITEM)
    return _start(agg, "update", Changelog(paths.sink, (ITEM,)), paths.checkpoint, available_now, "play_counts")


def read_play_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return Changelog(paths.sink, (ITEM,)).latest(spark)


def streaming_play_counts(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "streaming_play_counts")
    _finish(start_play_counts(table_stream(spark, folder, "listens"), paths))
    return read_play_counts(spark, paths)


# ------------------------------------------------------- listener counts


def start_listener_counts(plays: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Plays per (artist, user); a user seen again only raises a count."""
    agg = plays.where(F.col(ITEM).isNotNull()).groupBy(ITEM, MEMBER).agg(F.count(F.lit(1)).alias("n"))
    return _start(agg, "update", Changelog(paths.sink, (ITEM, MEMBER)), paths.checkpoint, available_now, "listener_counts")


def read_listener_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    pairs = Changelog(paths.sink, (ITEM, MEMBER)).latest(spark)
    return pairs.groupBy(ITEM).agg(F.count(MEMBER).alias("n_users"), F.sum("n").cast("bigint").alias("n_plays"))


def streaming_listener_counts(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "streaming_listener_counts")
    _finish(start_listener_counts(table_stream(spark, folder, "listens"), paths))
    return read_listener_counts(spark, paths)


# --------------------------------------------------------- listener sets


def start_listener_pairs(plays: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """New distinct (artist, user) pairs only; state is keyed by the pair."""
    pairs = plays.where(F.col(ITEM).isNotNull() & F.col(MEMBER).isNotNull()).select(ITEM, MEMBER).dropDuplicates()
    return _start(pairs, "append", Changelog(paths.sink, (ITEM, MEMBER)), paths.checkpoint, available_now, "listener_pairs")


def read_listener_sets(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    pairs = Changelog(paths.sink, (ITEM, MEMBER)).distinct_rows(spark)
    return sets.member_sets(pairs, ITEM, MEMBER, "users")


def streaming_listener_sets(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "streaming_listener_sets")
    _finish(start_listener_pairs(table_stream(spark, folder, "listens"), paths))
    return read_listener_sets(spark, paths)


# ------------------------------------------------------------ signatures


def start_signatures(plays: DataFrame, paths: StreamPaths, available_now: bool = True, sink=None) -> StreamingQuery:
    """Per-artist signatures; state is the slot-wise minimum so far."""
    sigs = minhash.minhash_signatures(plays, ITEM, MEMBER, COMPAT)
    return _start(sigs, "update", sink or Changelog(paths.sink, (ITEM,)), paths.checkpoint, available_now, "signatures")


def read_signatures(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    latest = Changelog(paths.sink, (ITEM,)).latest(spark)
    return latest.select(ITEM, F.col("signature").alias("signature", metadata=COMPAT.metadata))


def streaming_artist_signatures(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "streaming_artist_signatures")
    _finish(start_signatures(table_stream(spark, folder, "listens"), paths))
    return read_signatures(spark, paths)


def read_similar_minhash(
    spark: SparkSession, paths: StreamPaths, target: str, limit: float = listening.MINHASH_LIMIT
) -> DataFrame:
    """Artists currently within the estimated limit of the target."""
    return sets.within_distance(similarity.signature_distance_to_target(read_signatures(spark, paths), ITEM, target), limit)


def streaming_similar_artists_minhash(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "streaming_similar_artists_minhash")
    _finish(start_signatures(table_stream(spark, folder, "listens"), paths))
    return read_similar_minhash(spark, paths, listening.TARGET_ARTIST)


# ------------------------------------------------------ cluster assignment


class AssignChanged:
    """``foreachBatch`` sink: assign the artists whose signatures changed.

    Center signatures are computed once from the static centers table. Only
    the artists in a micro-batch are assigned, and their new assignments are
    appended to the change log, so the work per batch follows the batch.
    """

    def __init__(self, center_sigs: DataFrame, signatures: Changelog, assignments: Changelog):
        self.center_sigs = center_sigs.cache()
        self.signatures = signatures
        self.assignments = assignments

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        self.signatures.append(batch, epoch_id)
        sigs = batch.select(ITEM, F.col("signature").alias("signature", metadata=COMPAT.metadata))
        self.assignments.append(clustering.assign_clusters(sigs, self.center_sigs, ITEM), epoch_id)


def start_cluster_assignments(
    plays: DataFrame, center_sigs: DataFrame, paths: StreamPaths, available_now: bool = True
) -> StreamingQuery:
    sink = AssignChanged(center_sigs, Changelog(paths.sink + "/signatures", (ITEM,)), Changelog(paths.sink + "/assignments", (ITEM,)))
    return start_signatures(plays, paths, available_now, sink)


def read_cluster_assignments(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return Changelog(paths.sink + "/assignments", (ITEM,)).latest(spark)


def streaming_cluster_assignments(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "streaming_cluster_assignments")
    centers = cluster_plans.center_signatures(spark, folder)
    _finish(start_cluster_assignments(table_stream(spark, folder, "listens"), centers, paths))
    return read_cluster_assignments(spark, paths)


# ----------------------------------------------------------- word counts


def start_word_counts(texts: DataFrame, column: str, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    toks = texts.select(F.explode(text_lines(F.col(column))).alias("_l")).select(
        F.explode(space_tokens(F.col("_l"))).alias("word")
    )
    agg = toks.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return _start(agg, "update", Changelog(paths.sink, ("word",)), paths.checkpoint, available_now, "word_counts")


def read_word_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return Changelog(paths.sink, ("word",)).latest(spark)


def streaming_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "streaming_word_counts")
    _finish(start_word_counts(table_stream(spark, folder, "shouts"), "body", paths))
    return read_word_counts(spark, paths)
