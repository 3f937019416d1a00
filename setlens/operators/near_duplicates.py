"""Near-duplicate texts by shingle similarity.

1. Texts are normalised (lower case, punctuation removed, spaces collapsed)
   and exact copies are grouped by a hash of the normal form first, so a spam
   text repeated by thousands of rows is one text from then on.
2. Each distinct text becomes (text, shingle) rows of word 3-grams; a wide
   MinHash signature per text is one aggregation over those rows, with every
   slot a compiled ``xxhash64`` column.
3. LSH bands propose candidates: all pairs of distinct texts in a bucket whose
   shingle counts are close enough for the wanted similarity. Each bucket is
   joined in parts, so no task holds a crowded one.
4. Candidates are verified by exact shingle Jaccard similarity, counted by
   joining the shingle rows, and connected components of the verified pairs
   form the groups.

The whole text is shingled; nothing is truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlens.functions.hashing import wide_family
from setlens.operators.components import connected_components
from setlens.operators.minhash import minhash_signatures
from setlens.operators.similarity import lsh_buckets
from setlens.partitioning import spread
from setlens.storage import work_root

SHINGLE_WORDS = 3
MIN_SIMILARITY = 0.7
BANDS = 16
ROWS = 4
# Each bucket is joined in so many parts, so a crowded one is spread over tasks.
BUCKET_PARTS = 8


def normal_form(text):
    t = F.lower(text)
    t = F.regexp_replace(t, r"[\p{Punct}\p{S}]+", " ")
    return F.trim(F.regexp_replace(t, r"\s+", " "))


def shingles(words, k: int = SHINGLE_WORDS):
    """Distinct word ``k``-grams of a word array; a shorter text is one shingle.

    ``words`` should be a column reference: the lambda reads it once per
    position, so an expression there would be recomputed for every shingle.
    """
    n = F.size(words)
    grams = F.transform(
        F.sequence(F.lit(1), F.greatest(n - k + 1, F.lit(1))), lambda i: F.array_join(F.slice(words, i, k), " ")
    )
    return F.array_distinct(F.when(n == 0, F.array().cast("array<string>")).otherwise(grams))


def near_duplicate_groups(
    df: DataFrame, key: str, text: str, min_similarity: float = MIN_SIMILARITY, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """``key, group_id, group_size``: members of groups of two or more texts.

    ``group_id`` is the smallest key in the group.
    """
    normal = spread(df.select(key, text)).select(key, normal_form(F.col(text)).alias("_t")).where(F.col("_t") != "")
    normal = normal.withColumn("_h", F.sha2("_t", 256))
    reps = normal.groupBy("_h").agg(F.min(key).alias("_rep"), F.first("_t").alias("_t"))
    words = reps.select("_rep", F.split("_t", " ").alias("_w"))
    work_root(df.sparkSession)
    sh = words.select("_rep", F.explode(shingles(F.col("_w"))).alias("_s")).checkpoint()
    sizes = sh.groupBy("_rep").agg(F.count(F.lit(1)).alias("_n"))
    sigs = minhash_signatures(sh, "_rep", "_s", wide_family(bands * rows, seed=11))
    keyed = lsh_buckets(sigs, "_rep", bands, rows)
    sized = keyed.join(sizes, "_rep").select("_band", "_key", F.col("_rep").alias("src"), F.col("_n").alias("_ns"))
    shared = sized.groupBy("_band", "_key").agg(F.count(F.lit(1)).alias("_members")).where("_members > 1")
    members = sized.join(shared.drop("_members"), ["_band", "_key"])
    parts = members.withColumn("_part", F.pmod(F.xxhash64("src"), F.lit(BUCKET_PARTS)))
    others = members.withColumnRenamed("src", "dst").withColumnRenamed("_ns", "_nd")
    others = others.withColumn("_part", F.explode(F.expr(f"sequence(0L, {BUCKET_PARTS - 1}L)")))
    alike = F.least("_ns", "_nd") >= F.lit(min_similarity) * F.greatest("_ns", "_nd")
    cand = (
        parts.join(others, ["_band", "_key", "_part"])
        .where((F.col("src") < F.col("dst")) & alike)
        .select("src", "dst")
        .distinct()
    )
    common = (
        cand.join(sh.withColumnRenamed("_rep", "src"), "src")
        .join(sh.withColumnRenamed("_rep", "dst"), ["dst", "_s"])
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    verified = (
        common.join(sizes.select(F.col("_rep").alias("src"), F.col("_n").alias("_ns")), "src")
        .join(sizes.select(F.col("_rep").alias("dst"), F.col("_n").alias("_nd")), "dst")
        .where(F.col("_c").cast("double") >= F.lit(min_similarity) * (F.col("_ns") + F.col("_nd") - F.col("_c")))
        .select("src", "dst")
    )
    comps = connected_components(verified)
    rep_group = reps.select("_rep", "_h").join(comps.withColumnRenamed("node", "_rep"), "_rep", "left").select(
        "_h", F.coalesce("component", "_rep").alias("_g")
    )
    members = normal.join(rep_group, "_h").select(key, "_g")
    groups = members.groupBy("_g").agg(F.min(key).alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return (
        members.join(groups, "_g")
        .where(F.col("group_size") >= 2)
        .select(key, "group_id", F.col("group_size").cast("bigint"))
    )
