"""Stored signature and listener tables: new batches, repeated ones, and a run that stopped."""

import os

from setlens.operators.minhash import minhash_signatures
from setlens.plans import stores
from setlens.storage import new_run_dir

SCHEMA = "artist_name string, user_id string"
OLD = [("a", "u1"), ("b", "u2"), ("b", "u2")]
NEW = [("a", "u0"), ("a", "u1"), ("c", "u4"), ("a", None)]


def rows(df):
    return {r[0]: list(r[1]) for r in df.collect()}


def leave_unfinished_append(table):
    """A half-written file where a stopped task leaves it; made up for the test."""
    part = f"{table.removeprefix('file:')}/_temporary/0/_temporary/attempt_1"
    os.makedirs(part)
    with open(f"{part}/part-00000.parquet", "w") as f:
        f.write("half a file")


def test_signatures_of_repeated_batches(spark):
    table = new_run_dir(spark, "test_signatures")
    old, new = spark.createDataFrame(OLD, SCHEMA), spark.createDataFrame(NEW, SCHEMA)
    stores.append_signatures(old, table)
    leave_unfinished_append(table)
    for _ in range(2):
        stores.append_signatures(new, table)
        assert rows(stores.read_signatures(spark, table)) == rows(minhash_signatures(old.union(new), "artist_name", "user_id"))


def test_listener_sets_of_repeated_batches(spark):
    table = new_run_dir(spark, "test_listeners")
    stores.append_listeners(spark.createDataFrame(OLD, SCHEMA), table)
    leave_unfinished_append(table)
    for _ in range(2):
        stores.append_listeners(spark.createDataFrame(NEW, SCHEMA), table)
        assert rows(stores.read_listener_sets(spark, table)) == {"a": ["u0", "u1"], "b": ["u2"], "c": ["u4"]}
