"""Seed cluster files: a header line, then ``id,member,member,...`` lines.

The first line is always skipped and blank lines are skipped. Other lines are
split at every comma with no quoting or trimming, trailing empty fields are
dropped, field 0 is the cluster id and the rest are its members in file order;
an id-only line has its id as sole member. For an id on several lines, the
last line wins wholly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlens.functions.text import delimited_fields
from setlens.sources.lines import read_line_files


def parse_center_lines(lines: DataFrame, line_no: str = "line_no", line: str = "line") -> DataFrame:
    """``cluster_id, members`` from numbered center-file lines."""
    fields = delimited_fields(F.col(line), ",")
    rows = (
        lines.where((F.col(line_no) > 1) & (F.col(line) != ""))
        .select(F.col(line_no).alias("_no"), fields.alias("_f"))
        .where(F.size("_f") > 0)
        .select(
            "_no",
            F.col("_f")[0].alias("cluster_id"),
            F.when(F.size("_f") == 1, F.col("_f")).otherwise(F.slice("_f", 2, F.size("_f") - 1)).alias("_m"),
        )
    )
    return rows.groupBy("cluster_id").agg(F.max_by("_m", "_no").alias("members"))


def read_centers(spark: SparkSession, path: str) -> DataFrame:
    """``cluster_id, members`` from a centers file (or a folder of them)."""
    return parse_center_lines(read_line_files(spark, path))


def center_members(centers: DataFrame, member: str = "user_id") -> DataFrame:
    """One row per distinct (cluster, member) pair."""
    return centers.select("cluster_id", F.explode("members").alias(member)).distinct()
