"""Connected groups of 64-bit fingerprints that share a candidate key, without listing all pairs.

A crowded bucket of near copies holds about as many links as pairs. Only its
groups matter, so two passes find them:

1. Each bucket's members are compared with the bucket's smallest member, which
   already joins most of a dense group.
2. What is still in another group than the smallest member is compared with all
   members of other groups. Two members of one group need no comparison.

Every pair within the distance ends up in one group, whatever the bucket's size.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from setlens.llm.joins import sized
from setlens.operators.components import connected_components
from setlens.storage import stored


def bits_apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def crowded_buckets(items: DataFrame, keys: Column) -> DataFrame:
    """``key, id, fp, first_id, first_fp, n`` for the members of each bucket of two or more.

    ``items`` has distinct non-null ``id`` (long) and ``fp`` (long), ``keys`` is an
    array of longs, and the ``first`` member is the one with the smallest id.
    """
    members = items.select("id", "fp", F.explode(keys).alias("key"))
    firsts = stored(members.groupBy("key").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    crowded = stored(members.join(sized(firsts), "key"))
    first_prints = crowded.where("id = first_id").select("key", F.col("fp").alias("first_fp"))
    return stored(crowded.join(first_prints, "key"))


def block_keys(fp: Column, max_bits: int) -> Column:
    """An array of keys; fingerprints within ``max_bits`` share one at least.

    The 64 bits are cut into two blocks more than may differ, so two blocks stay equal. Each key is a pair of blocks.
    """
    width = -(-64 // (max_bits + 2))
    keys = []
    for number, starts in enumerate(combinations(range(0, 64, width), 2)):
        parts = [F.shiftrightunsigned(fp, start).bitwiseAND(F.lit((1 << width) - 1)) for start in starts]
        keys.append(reduce(lambda key, part: F.shiftleft(key, width).bitwiseOR(part), parts, F.lit(number).cast("long")))
    return F.array(*keys)


def _close(max_bits: int, min_ratio: float) -> Column:
    """Whether the ``fp`` of ``a`` and ``b`` are near, and the smaller ``size`` is large enough for the other."""
    near = bits_apart("a.fp", "b.fp") <= max_bits
    return near & (F.least("a.size", "b.size") >= min_ratio * F.greatest("a.size", "b.size")) if min_ratio else near


def near_members(items: DataFrame, max_bits: int, min_ratio: float = 0) -> DataFrame:
    """``key`` and the columns of ``items`` for each item and each of its buckets that holds another one close to it.

    ``items`` is a stored table with distinct non-null ``id`` (long) and ``fp`` (long). With ``min_ratio`` it also has a
    ``size``, and the smaller size of two close items is at least that share of the larger one. No pairs are listed:
    the search for an item ends with the first one found.
    """
    members = items.select("*", F.explode(block_keys(F.col("fp"), max_bits)).alias("key"))
    # Both sides are the same table without new names, so one shuffle serves both.
    other = (F.col("a.key") == F.col("b.key")) & (F.col("a.id") != F.col("b.id"))
    return members.alias("a").join(members.alias("b"), other & _close(max_bits, min_ratio), "left_semi").select("a.*")


def near_items(items: DataFrame, max_bits: int) -> DataFrame:
    """``id`` of every item of a stored table (``id``, ``fp``) within ``max_bits`` of another one, without listing pairs."""
    return near_members(items, max_bits).select("id").distinct()


def linked_groups(
    crowded: DataFrame, max_bits: int, verify: Callable[[DataFrame], DataFrame] | None = None, min_ratio: float = 0
) -> DataFrame:
    """``id, component`` of all items with a link; the component is its smallest id.

    Two members of a bucket of ``crowded`` are linked if they differ in at most
    ``max_bits`` bits and pass ``verify``, which takes a table with the columns ``a``
    and ``b`` (ids) and returns the rows to keep. With ``min_ratio``, ``crowded`` has a ``size``
    as in :func:`near_members`.
    """
    check = verify or (lambda pairs: pairs)
    near_first = crowded.where((F.col("id") != F.col("first_id")) & (bits_apart("fp", "first_fp") <= max_bits))
    stars = check(near_first.select(F.col("first_id").alias("a"), F.col("id").alias("b")).distinct())
    groups = connected_components(stars, "a", "b").withColumnRenamed("node", "id")

    # The first member was compared with all others, so only these are left to compare.
    size = ["size"] if min_ratio else []
    grouped = crowded.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id"))
    of_first = F.max(F.when(F.col("id") == F.col("first_id"), F.col("group"))).over(Window.partitionBy("key"))
    others = grouped.select("key", "id", "fp", *size, "first_id", "group", (F.col("group") != of_first).alias("apart")).where("id != first_id")
    new = (F.col("a.group") != F.col("b.group")) & (~F.col("b.apart") | (F.col("a.id") < F.col("b.id")))
    crossing = stored(
        others.where("apart").alias("a")
        .join(others.alias("b"), (F.col("a.key") == F.col("b.key")) & new & _close(max_bits, min_ratio))
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), F.col("a.group").alias("group_a"), F.col("b.group").alias("group_b"))
        .distinct()
    )
    kept = crossing.join(check(crossing.select("a", "b")), ["a", "b"]) if verify else crossing
    merged = connected_components(kept.select("group_a", "group_b").distinct(), "group_a", "group_b")
    merged = merged.select(F.col("node").alias("group"), F.col("component").alias("merged"))
    alone = kept.select(F.col("a").alias("id")).union(kept.select(F.col("b").alias("id"))).distinct()
    known = groups.select("id", F.col("component").alias("group")).unionByName(
        alone.join(groups, "id", "left_anti").select("id", F.col("id").alias("group"))
    )
    return known.join(merged, "group", "left").select("id", F.coalesce("merged", "group").alias("component"))
