"""Order-insensitive comparison of Spark results with DuckDB statements of the same queries."""

import math
import os
from collections import Counter
from datetime import datetime

import duckdb

TABLES = ("listens", "listen_lines", "users", "artists", "shouts", "center_lines", "deliveries")


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 12)
    if isinstance(v, datetime) and v.tzinfo:
        return v.astimezone().replace(tzinfo=None)  # local time, as Spark collects it
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql):
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


DUCK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "INTEGER": "int",
    "DATE": "date",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
}


def assert_same_schema(df, con, sql):
    rel = con.sql(sql)
    want = [(c, DUCK_TYPES.get(str(t), str(t))) for c, t in zip(rel.columns, rel.types)]
    got = [(f.name, f.dataType.simpleString()) for f in df.schema]
    assert got == want, f"schema {got} != {want}"


def assert_same(df, con, sql):
    assert_same_schema(df, con, sql)
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; {sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
