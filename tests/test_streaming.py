"""Streaming queries: final state equals the batch result, across restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from setlens.operators import counts, sets
from setlens.operators.minhash import minhash_signatures
from setlens.operators.text import text_word_counts
from setlens.streaming import queries as sq
from setlens.streaming.changelog import Changelog
from setlens.storage import new_run_dir

SCHEMA = "artist_name string, user_id string"


def write_part(spark, rows, folder):
    """Writes the rows as one Parquet file in its own folder."""
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(folder)


def plays_rows():
    rows = []
    for i in range(60):
        rows.append((f"a{i % 7}", f"u{(i * 5) % 11}"))
    rows += [("a0", "u0")] * 5 + [("a 0", "u0"), ("A0", "u1")]
    return rows


def stream_in_two_runs(spark, rows, start, read):
    """Runs a query over the first two files, stops, adds two more and resumes."""
    landing = tempfile.mkdtemp(prefix="stream-landing-")
    parts = [[r for j, r in enumerate(rows) if j % 4 == i] for i in range(4)]
    paths = sq.StreamPaths.fresh(spark, "test_stream")
    for batch in ((0, 1), (2, 3)):
        for i in batch:
            write_part(spark, parts[i], os.path.join(landing, f"part{i}"))
        src = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(landing)
        q = start(src, paths)
        q.awaitTermination()
        assert q.exception() is None
    return read(spark, paths)


def as_dict(df, key, *vals):
    return {r[key]: tuple(r[v] for v in vals) for r in df.collect()}


def test_play_counts_resume(spark):
    rows = plays_rows()
    got = stream_in_two_runs(spark, rows, sq.start_play_counts, sq.read_play_counts)
    want = counts.event_counts(spark.createDataFrame(rows, SCHEMA), "artist_name")
    assert as_dict(got, "artist_name", "n") == as_dict(want, "artist_name", "n")


def test_listener_counts_resume(spark):
    rows = plays_rows()
    got = stream_in_two_runs(spark, rows, sq.start_listener_counts, sq.read_listener_counts)
    want = counts.listener_counts(spark.createDataFrame(rows, SCHEMA), "artist_name", "user_id")
    assert as_dict(got, "artist_name", "n_users", "n_plays") == as_dict(want, "artist_name", "n_users", "n_plays")


def test_listener_sets_resume(spark):
    rows = plays_rows()
    got = stream_in_two_runs(spark, rows, sq.start_listener_pairs, sq.read_listener_sets)
    want = sets.member_sets(spark.createDataFrame(rows, SCHEMA), "artist_name", "user_id", "users")
    assert as_dict(got, "artist_name", "users") == as_dict(want, "artist_name", "users")


def test_signatures_resume(spark):
    rows = plays_rows()
    got = stream_in_two_runs(spark, rows, sq.start_signatures, sq.read_signatures)
    want = minhash_signatures(spark.createDataFrame(rows, SCHEMA), "artist_name", "user_id")
    assert as_dict(got, "artist_name", "signature") == as_dict(want, "artist_name", "signature")


def test_changelog_replay_is_idempotent(spark):
    log = Changelog(new_run_dir(spark, "test_log"), ("k",))
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    log.append(batch, 0)
    log.append(batch, 0)
    log.append(spark.createDataFrame([("a", 5)], "k string, v long"), 1)
    assert as_dict(log.latest(spark), "k", "v") == {"a": (5,), "b": (2,)}


def test_word_count_stream_matches_batch(spark, sf0001):
    got = sq.streaming_word_counts(spark, sf0001)
    want = text_word_counts(spark.read.parquet(f"{sf0001}/shouts.parquet"), "body")
    assert as_dict(got, "word", "n") == as_dict(want, "word", "n")


def test_stream_assignments_match_batch(spark, sf0001):
    from setlens.plans import clusters

    got = as_dict(sq.streaming_cluster_assignments(spark, sf0001), "artist_name", "cluster_id", "distance")
    want = as_dict(clusters.cluster_assignments(spark, sf0001), "artist_name", "cluster_id", "distance")
    assert got == want


def test_table_stream_reads_a_folder_of_parts(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    rows = plays_rows()
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(os.path.join(folder, "listens.parquet"))
    got = sq.streaming_play_counts(spark, folder)
    want = counts.event_counts(spark.createDataFrame(rows, SCHEMA), "artist_name")
    assert as_dict(got, "artist_name", "n") == as_dict(want, "artist_name", "n")
