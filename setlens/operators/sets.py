"""Member sets and exact Jaccard distance.

Exact distances never build arrays on the search path: the target's members
are joined to the distinct (item, member) edges, and a count aggregate gives
each item's set size and overlap. Only the target's set size, one number, is
fetched to the driver; it also lets an unknown target fail clearly before any
output is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlens.functions.distance import jaccard_distance


class TargetNotFound(ValueError):
    """The search target has no row in the input."""


def distinct_edges(df: DataFrame, item: str, member: str) -> DataFrame:
    """Distinct (item, member) pairs with both present."""
    return df.select(item, member).where(F.col(item).isNotNull() & F.col(member).isNotNull()).distinct()


def member_sets(df: DataFrame, item: str, member: str, out: str = "members") -> DataFrame:
    """``item, out``: each item's distinct members, sorted by code point.

    ``collect_set`` dedups map-side before the shuffle. The set of one item is
    one value, so it must fit in a task's memory; search and clustering never
    build these arrays.
    """
    return (
        df.where(F.col(item).isNotNull() & F.col(member).isNotNull())
        .groupBy(item)
        .agg(F.sort_array(F.collect_set(member)).alias(out))
    )


def explode_sets(sets: DataFrame, item: str, members: str, member: str) -> DataFrame:
    return sets.select(item, F.explode(members).alias(member))


def merge_member_sets(frames: list[DataFrame], item: str, members: str) -> DataFrame:
    """Union of each item's sets over several set tables."""
    member = "_member"
    edges = None
    for df in frames:
        e = explode_sets(df, item, members, member)
        edges = e if edges is None else edges.unionByName(e)
    return member_sets(edges, item, member, members)


def target_size(edges: DataFrame, item: str, member: str, target: str) -> int:
    """Distinct members of the target; raises :class:`TargetNotFound` if none."""
    n = edges.where(F.col(item) == F.lit(target)).select(member).distinct().count()
    if n == 0:
        raise TargetNotFound(f"target {target!r} has no rows in column {item!r}")
    return n


def overlap_to_target(df: DataFrame, item: str, member: str, target: str) -> DataFrame:
    """``item, n_common, n_union, distance`` from every item to the target.

    The join to the target's members is left to the planner: a small target
    set is broadcast, a large one is shuffled by member.
    """
    edges = distinct_edges(df, item, member)
    n_target = target_size(edges, item, member, target)
    target_members = edges.where(F.col(item) == F.lit(target)).select(F.col(member).alias("_tm"))
    scored = (
        edges.join(target_members, edges[member] == target_members["_tm"], "left")
        .groupBy(item)
        .agg(F.count(F.lit(1)).alias("_n"), F.count("_tm").alias("n_common"))
    )
    n_union = F.col("_n") + F.lit(n_target) - F.col("n_common")
    return scored.select(
        item,
        F.col("n_common").cast("bigint").alias("n_common"),
        n_union.cast("bigint").alias("n_union"),
        jaccard_distance(F.col("n_common"), n_union).alias("distance"),
    )


def jaccard_to_target(df: DataFrame, item: str, member: str, target: str) -> DataFrame:
    """``item, distance``: exact Jaccard distance from every item to the target."""
    return overlap_to_target(df, item, member, target).select(item, "distance")


def within_distance(df: DataFrame, limit: float, distance: str = "distance") -> DataFrame:
    """Rows strictly below ``limit``."""
    return df.where(F.col(distance) < F.lit(float(limit)))


def set_overlap(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Add ``n_common``, ``n_union`` and ``distance`` for two array columns."""
    common = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return pairs.withColumns(
        {
            "n_common": common.cast("bigint"),
            "n_union": union.cast("bigint"),
            "distance": jaccard_distance(common, union),
        }
    )
