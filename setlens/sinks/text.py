"""Line layouts and the text writer.

Nothing is escaped, so a name holding a comma or parenthesis is written as is;
text is an export format, and results meant to be read again are kept as
Parquet. The writer uses Spark's default save mode, so it fails if the target
folder already exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setlens.functions.text import shortest_double_text


def pair_line(key: Column, value: Column) -> Column:
    """``(key,value)``."""
    return F.concat(F.lit("("), key, F.lit(","), value, F.lit(")"))


def count_line(key: Column, n: Column) -> Column:
    return pair_line(key, n.cast("string"))


def distance_line(key: Column, distance: Column) -> Column:
    return pair_line(key, shortest_double_text(distance))


def set_line(key: Column, members: Column) -> Column:
    """``(key,[m1, m2])`` with members in stored order."""
    return F.concat(F.lit("("), key, F.lit(",["), F.array_join(members, ", "), F.lit("])"))


def signature_line(key: Column, signature: Column) -> Column:
    """``(key, s0, s1, ...)``: note the space after the first comma."""
    return F.concat(F.lit("("), key, F.lit(", "), F.array_join(signature.cast("array<string>"), ", "), F.lit(")"))


def assignment_line(key: Column, cluster: Column) -> Column:
    """``(key,cluster)``; an item without a cluster is written with ``null``."""
    return pair_line(key, F.coalesce(cluster, F.lit("null")))


def roster_line(cluster: Column, items: Column) -> Column:
    """``(cluster,item1,item2,...)``."""
    return F.concat(F.lit("("), cluster, F.lit(","), F.array_join(items, ","), F.lit(")"))


def write_lines(df: DataFrame, line: Column, path: str) -> str:
    """Write one text line per row into the new folder ``path``."""
    df.select(line.alias("value")).write.text(path)
    return path
