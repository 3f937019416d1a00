"""Assigning items to the nearest of a given set of cluster centers.

Item and center slot values are joined on (slot, value), which counts the equal
slots of every pair that shares at least one. So the work follows the matches,
not items times centers, for any number of centers.

Ties go to the smallest cluster id by code point; there is no cutoff, so an
item sharing nothing with any center is still assigned, at distance 1.0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlens.functions.distance import jaccard_distance, signature_distance
from setlens.functions.hashing import COMPAT, HashFamily, check_same_family
from setlens.operators.minhash import minhash_signatures
from setlens.sources.centers import center_members
from setlens.storage import stored


def center_signatures(centers: DataFrame, family: HashFamily = COMPAT, member: str = "user_id") -> DataFrame:
    """``cluster_id, signature`` over each center's distinct members."""
    return minhash_signatures(center_members(centers, member), "cluster_id", member, family)


def _n_slots(sigs: DataFrame) -> int:
    return sigs.schema["signature"].metadata.get("setlens.slots", COMPAT.n_slots)


def _slot_values(sigs: DataFrame, key: str) -> DataFrame:
    return sigs.select(key, F.posexplode("signature").alias("_slot", "_v"))


def assign_clusters(sigs: DataFrame, center_sigs: DataFrame, item: str) -> DataFrame:
    """``item, cluster_id, distance``: each item's nearest center by estimated distance.

    Items and centers meet on equal slot values; the planner broadcasts the center
    side when it is small. An item that shares no slot with any center is at
    distance 1 from all and goes to the smallest id. With no centers, both
    ``cluster_id`` and ``distance`` are null.
    """
    check_same_family([(sigs, "signature"), (center_sigs, "signature")])
    n = _n_slots(sigs)
    matches = (
        _slot_values(sigs, item)
        .join(_slot_values(center_sigs, "cluster_id"), ["_slot", "_v"])
        .groupBy(item, "cluster_id")
        .agg(F.count(F.lit(1)).alias("_e"))
        .select(
            item,
            F.struct((F.lit(1.0) - F.col("_e").cast("double") / F.lit(float(n))).alias("distance"), "cluster_id").alias("_d"),
        )
        .groupBy(item)
        .agg(F.min("_d").alias("_best"))
    )
    first_id = center_sigs.agg(F.min("cluster_id")).first()[0]
    return (
        sigs.select(item)
        .join(matches, item, "left")
        .select(
            item,
            F.coalesce(F.col("_best.cluster_id"), F.lit(first_id)).alias("cluster_id"),
            F.coalesce(
                F.col("_best.distance"), F.when(F.lit(first_id).isNotNull(), F.lit(1.0))
            ).alias("distance"),
        )
    )


def middle_signatures(sigs: DataFrame, assigned: DataFrame, item: str) -> DataFrame:
    """``cluster_id, signature``: in each slot the most frequent value of the cluster's items, ties to the smallest."""
    values = _slot_values(sigs, item).join(assigned.select(item, "cluster_id"), item)
    counts = values.groupBy("cluster_id", "_slot", "_v").agg(F.count(F.lit(1)).alias("_n"))
    modes = counts.groupBy("cluster_id", "_slot").agg(F.max_by("_v", F.struct("_n", -F.col("_v"))).alias("_v"))
    slots = F.array_sort(F.collect_list(F.struct("_slot", "_v")))
    return modes.groupBy("cluster_id").agg(slots["_v"].alias("signature"))


def refine_clusters(sigs: DataFrame, center_sigs: DataFrame, item: str) -> DataFrame:
    """``cluster_id, signature, n_artists, mean_distance`` after moving the centers to the middle of their items.

    Each round assigns every item to its nearest center and then moves each center to the middle
    of its items; one without items stays. Neither step can raise the sum of all distances. The
    rounds end when no item changes its cluster. A round's assignments and centers are stored, so
    no round repeats an earlier one.
    """
    check_same_family([(sigs, "signature"), (center_sigs, "signature")])
    family = center_sigs.schema["signature"].metadata
    sigs, centers = stored(sigs, "signatures"), stored(center_sigs, "centers")
    before = None
    while True:
        assigned = stored(assign_clusters(sigs, centers, item), "assignments")
        if before is not None:
            was = before.select(item, F.col("cluster_id").alias("_was"))
            if assigned.join(was, item).where(~F.col("cluster_id").eqNullSafe(F.col("_was"))).isEmpty():
                break
        middle = middle_signatures(sigs, assigned, item).withColumnRenamed("signature", "_middle")
        moved = F.coalesce("_middle", "signature").alias("signature", metadata=family)
        centers = stored(centers.join(middle, "cluster_id", "left").select("cluster_id", moved), "centers")
        before = assigned
    sizes = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("_n"), F.avg("distance").alias("mean_distance"))
    return centers.join(sizes, "cluster_id", "left").select(
        "cluster_id", "signature", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_artists"), "mean_distance"
    )


def center_distances(sigs: DataFrame, center_sigs: DataFrame, item: str) -> DataFrame:
    """``item, cluster_id, distance`` for every pair of item and center, which is the requested table."""
    check_same_family([(sigs, "signature"), (center_sigs, "signature")])
    centers = center_sigs.select("cluster_id", F.col("signature").alias("_center"))
    distance = signature_distance(F.col("signature"), F.col("_center"), _n_slots(sigs))
    return sigs.crossJoin(centers).select(item, "cluster_id", distance.alias("distance"))


def assign_clusters_exact(
    df: DataFrame, item: str, member: str, centers: DataFrame
) -> DataFrame:
    """``item, cluster_id, distance`` by exact Jaccard distance of member sets.

    Overlaps come from joining the distinct item edges to the distinct center
    members on the member; the planner broadcasts the center side when small.
    """
    edges = df.select(item, member).where(F.col(item).isNotNull() & F.col(member).isNotNull()).distinct()
    cm = center_members(centers, member)
    sizes_i = edges.groupBy(item).agg(F.count(F.lit(1)).alias("_ni"))
    sizes_c = cm.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("_nc"))
    common = edges.join(cm, member).groupBy(item, "cluster_id").agg(F.count(F.lit(1)).alias("_c"))
    scored = (
        common.join(sizes_i, item)
        .join(sizes_c, "cluster_id")
        .select(
            item,
            F.struct(
                jaccard_distance(F.col("_c"), F.col("_ni") + F.col("_nc") - F.col("_c")).alias("distance"),
                "cluster_id",
            ).alias("_d"),
        )
        .groupBy(item)
        .agg(F.min("_d").alias("_best"))
    )
    first_id = cm.select("cluster_id").union(centers.select("cluster_id")).agg(F.min("cluster_id")).first()[0]
    return sizes_i.select(item).join(scored, item, "left").select(
        item,
        F.coalesce(F.col("_best.cluster_id"), F.lit(first_id)).alias("cluster_id"),
        F.coalesce(F.col("_best.distance"), F.when(F.lit(first_id).isNotNull(), F.lit(1.0))).alias("distance"),
    )


def cluster_rosters(assignments: DataFrame, item: str) -> DataFrame:
    """``cluster_id, items``: each non-empty cluster's items, sorted."""
    return (
        assignments.where(F.col("cluster_id").isNotNull())
        .groupBy("cluster_id")
        .agg(F.sort_array(F.collect_set(item)).alias("items"))
    )


def cluster_sizes(assignments: DataFrame, counts: DataFrame, item: str) -> DataFrame:
    """``cluster_id, n_artists, n_plays, n_unmatched`` per non-empty cluster."""
    return (
        assignments.where(F.col("cluster_id").isNotNull())
        .join(counts.select(item, F.col("n").alias("_n")), item, "left")
        .groupBy("cluster_id")
        .agg(
            F.count(F.lit(1)).alias("n_artists"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_plays"),
            F.count(F.when(F.col("distance") == 1.0, 1)).alias("n_unmatched"),
        )
    )
