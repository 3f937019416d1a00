"""Per-artist tables that new batches of log files are folded into.

A table is a folder of Parquet files to which each batch appends its own rows. Reading
merges the rows of an artist, by slot-wise minimum or set union. Both give the same
result however often a row was appended, so a run that stopped is simply repeated,
whether or not files of its finished tasks turn up later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from setlens.functions.hashing import COMPAT
from setlens.operators import minhash, sets
from setlens.plans import listening, raw_logs
from setlens.storage import new_run_dir


def append_signatures(plays: DataFrame, table: str) -> None:
    """Adds the signatures of the artists in ``plays`` to ``table``."""
    signatures = minhash.minhash_signatures(plays, listening.ITEM, listening.MEMBER, COMPAT)
    signatures.write.mode("append").parquet(table)


def read_signatures(spark: SparkSession, table: str) -> DataFrame:
    """``artist_name, signature``: one row for each artist of any batch."""
    return minhash.merge_signatures([spark.read.parquet(table)], listening.ITEM)


def append_listeners(plays: DataFrame, table: str) -> None:
    """Adds the distinct listeners of the artists in ``plays`` to ``table``."""
    sets.distinct_edges(plays, listening.ITEM, listening.MEMBER).write.mode("append").parquet(table)


def read_listener_sets(spark: SparkSession, table: str) -> DataFrame:
    """``artist_name, users``: one row for each artist of any batch."""
    return sets.member_sets(spark.read.parquet(table), listening.ITEM, listening.MEMBER, "users")


def signature_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Store the parsed log's signatures, then fold in the raw files' batch."""
    table = new_run_dir(spark, "signature_store")
    append_signatures(listening.plays(spark, folder), table)
    append_signatures(raw_logs.raw_plays(spark, folder), table)
    return read_signatures(spark, table)


SIGNATURE_STORE_UPSERT_SQL = raw_logs.MERGED_SIGNATURES_SQL


def listener_set_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Store the parsed log's listener sets, then fold in the raw files' batch."""
    table = new_run_dir(spark, "listener_set_store")
    append_listeners(listening.plays(spark, folder), table)
    append_listeners(raw_logs.raw_plays(spark, folder), table)
    return read_listener_sets(spark, table)


LISTENER_SET_STORE_UPSERT_SQL = raw_logs.MERGED_LISTENER_SETS_SQL
