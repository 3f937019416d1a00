"""Similarity search: distance to one target, pairs among popular items,
nearest neighbours and all-pairs search with locality-sensitive hashing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from setlens.functions.distance import equal_slots, jaccard_distance, literal_signature, signature_distance
from setlens.functions.hashing import HashFamily, family_of, wide_family
from setlens.operators.counts import distinct_total
from setlens.operators.minhash import minhash_signatures
from setlens.operators.sets import TargetNotFound, distinct_edges

#: Pairs of popular items are computed in the square of so many parts.
PAIR_PARTS = 16


def target_signature(signatures: DataFrame, item: str, target: str, signature: str = "signature") -> list[int]:
    """The target's signature, fetched to the driver.

    A signature has a fixed number of slots whatever the data size. Pass
    signatures of the target's rows only (filter the edges first): the hash
    projection is opaque to the optimizer, so a filter on the finished
    signatures would not reach the scan.
    """
    row = signatures.where(F.col(item) == F.lit(target)).select(signature).first()
    if row is None or row[0] is None:
        raise TargetNotFound(f"target {target!r} has no signature in column {item!r}")
    return list(row[0])


def _n_slots(signatures: DataFrame, signature: str, fallback: int) -> int:
    fam = family_of(signatures, signature)
    return fam[1] if fam else fallback


def signature_distance_to_target(
    signatures: DataFrame, item: str, target: str, signature: str = "signature", target_signatures: DataFrame | None = None
) -> DataFrame:
    """``item, distance``: estimated distance from every item to the target.

    ``target_signatures`` may hold just the target's signature, computed from
    its own rows, so that fetching it reads only those rows.
    """
    t = target_signature(signatures if target_signatures is None else target_signatures, item, target, signature)
    n = _n_slots(signatures, signature, len(t))
    return signatures.select(item, signature_distance(F.col(signature), literal_signature(t), n).alias("distance"))


def with_signature_distance(pairs: DataFrame, a: str, b: str, out: str = "distance") -> DataFrame:
    """Add the estimated distance between two signature columns of each row."""
    fam_a, fam_b = family_of(pairs, a), family_of(pairs, b)
    if fam_a and fam_b and fam_a != fam_b:
        raise ValueError(f"signatures come from different hash families: {fam_a} and {fam_b}")
    size = F.lit(float(fam_a[1])) if fam_a else F.size(a).cast("double")
    return pairs.withColumn(out, F.lit(1.0) - equal_slots(F.col(a), F.col(b)).cast("double") / size)


def qualifying_items(counts: DataFrame, n_members_total, min_fraction: float, min_members: int = 1) -> DataFrame:
    """Items whose distinct members number at least ``min_fraction`` of all members.

    The comparison is done in integers (``n * 10^6 >= fraction * 10^6 * total``)
    so that a threshold such as 5% is exact. ``n_members_total`` may be a
    number or a scalar column.
    """
    scale = 1_000_000
    need = F.lit(int(round(min_fraction * scale))) * n_members_total
    return counts.where((F.col("n_users") * F.lit(scale) >= need) & (F.col("n_users") >= min_members))


def _heads(df: DataFrame, item: str, member: str, min_fraction: float, min_members: int = 1):
    """Distinct edges, every item's member count, and the qualifying items."""
    edges = distinct_edges(df, item, member)
    total = distinct_total(edges, member)
    counts = edges.groupBy(item).agg(F.count(F.lit(1)).alias("n_users"))
    return edges, counts, qualifying_items(counts, total, min_fraction, min_members)


def _ordered_pairs(heads: DataFrame, item: str, value: str, a: str, b: str) -> DataFrame:
    """Every unordered pair of qualifying items, ``artist_a < artist_b`` by code point, with ``value`` of both.

    The pair table is the requested output itself. The qualifying set is small
    by construction (each item needs a fixed share of all members, so there
    are at most ``1 / fraction`` times the mean items per member). Its items are
    dealt into parts, and pairs of parts are the join key. A join without a key
    would take a task for each pair of partitions, however few rows they hold.
    """
    own = F.pmod(F.xxhash64(item), F.lit(PAIR_PARTS))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PAIR_PARTS - 1).cast("long")))
    left = heads.select(F.col(item).alias("artist_a"), F.col(value).alias(a), own.alias("_pa"), every.alias("_pb"))
    right = heads.select(F.col(item).alias("artist_b"), F.col(value).alias(b), own.alias("_pb"), every.alias("_pa"))
    return left.join(right, ["_pa", "_pb"]).where(F.col("artist_a") < F.col("artist_b")).drop("_pa", "_pb")


def head_pair_overlaps(df: DataFrame, item: str, member: str, min_fraction: float = 0.05) -> DataFrame:
    """``artist_a, artist_b, n_common, n_union, distance`` over popular items.

    Overlaps are counted from co-listening: the edges of qualifying items are
    joined to themselves on the member, which costs the sum over members of
    their qualifying items squared and is never more than intersecting every
    pair's sets. Pairs sharing no member come from the pair table at 1.0.
    """
    edges, _, heads = _heads(df, item, member, min_fraction)
    head_edges = edges.join(heads.select(item), item, "left_semi").select(item, F.col(member).alias("_m"))
    l = head_edges.select(F.col(item).alias("artist_a"), "_m")
    r = head_edges.select(F.col(item).alias("artist_b"), "_m")
    common = (
        l.join(r, "_m").where(F.col("artist_a") < F.col("artist_b")).groupBy("artist_a", "artist_b").agg(
            F.count(F.lit(1)).alias("_c")
        )
    )
    pairs = _ordered_pairs(heads, item, "n_users", "_na", "_nb").join(common, ["artist_a", "artist_b"], "left")
    n_common = F.coalesce(F.col("_c"), F.lit(0)).cast("bigint")
    n_union = (F.col("_na") + F.col("_nb") - n_common).cast("bigint")
    return pairs.select(
        "artist_a",
        "artist_b",
        n_common.alias("n_common"),
        n_union.alias("n_union"),
        jaccard_distance(n_common, n_union).alias("distance"),
    )


def head_pair_signature_distances(
    df: DataFrame, item: str, member: str, signatures: DataFrame, min_fraction: float = 0.05, signature: str = "signature"
) -> DataFrame:
    """``artist_a, artist_b, distance``: estimated distances over popular items."""
    _, _, heads = _heads(df, item, member, min_fraction)
    n = _n_slots(signatures, signature, 20)
    pairs = _ordered_pairs(heads.join(signatures, item), item, signature, "_sa", "_sb")
    return pairs.select("artist_a", "artist_b", signature_distance(F.col("_sa"), F.col("_sb"), n).alias("distance"))


def _nearest(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of each ``_src`` with the smallest distance, ties by neighbour name, with their ``rank``."""
    w = Window.partitionBy("_src").orderBy(F.col("distance").asc(), F.col("neighbor").asc())
    return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _pair_distances(shared: DataFrame) -> DataFrame:
    """``_src, neighbor, distance`` from a row for each member that two sets share, ``_ns`` and ``_nn`` being their sizes."""
    common = shared.groupBy("_src", "neighbor", (F.col("_ns") + F.col("_nn")).alias("_both")).agg(F.count(F.lit(1)).alias("_c"))
    return common.select("_src", "neighbor", jaccard_distance(F.col("_c"), F.col("_both") - F.col("_c")).alias("distance"))


def top_neighbors(
    df: DataFrame, item: str, member: str, min_fraction: float = 0.05, k: int = 5
) -> DataFrame:
    """``item, rank, neighbor, distance``: the ``k`` nearest other items of each
    popular item by exact distance, ties by neighbour name.

    Candidates are all items sharing a member with the source, found by a join
    on the member. Popular items are compared with each other first, each pair
    once. A rarer item is at least as far away as it would be with all its members
    in the source's set. If that is farther than the source's ``k``-th popular
    neighbour, the two are never counted. Rarer items are most of all items, so
    this keeps most pairs out of the aggregation.
    """
    edges, counts, heads = _heads(df, item, member, min_fraction)
    src = edges.join(heads, item).select(F.col(item).alias("_src"), F.col("n_users").alias("_ns"), F.col(member).alias("_m"))
    popular = src.select(F.col("_src").alias("neighbor"), F.col("_ns").alias("_nn"), "_m")
    once = _pair_distances(src.join(popular, "_m").where(F.col("_src") < F.col("neighbor")))
    turned = once.select(F.col("neighbor").alias("_src"), F.col("_src").alias("neighbor"), "distance")
    near = _nearest(once.unionByName(turned), k)

    reach = near.where(F.col("rank") == k).select("_src", F.col("distance").alias("_reach"))
    rare = edges.join(counts.join(heads, item, "left_anti"), item).select(
        F.col(item).alias("neighbor"), F.col("n_users").alias("_nn"), F.col(member).alias("_m")
    )
    within = F.col("_reach").isNull() | (jaccard_distance(F.col("_nn"), F.col("_ns")) <= F.col("_reach"))
    others = _pair_distances(src.join(reach, "_src", "left").join(rare, "_m").where(within))
    return _nearest(near.drop("rank").unionByName(others), k).select(
        F.col("_src").alias(item), F.col("rank").cast("int"), "neighbor", "distance"
    )


def lsh_buckets(signatures: DataFrame, item: str, bands: int, rows: int, signature: str = "signature") -> DataFrame:
    """``item, _band, _key``: each item's bucket in every band.

    A band is ``rows`` consecutive slots and its key a hash of their values.
    """
    return signatures.select(
        item,
        F.posexplode(
            F.array(*[F.xxhash64(F.slice(signature, b * rows + 1, rows)) for b in range(bands)])
        ).alias("_band", "_key"),
    )


def lsh_candidate_pairs(
    signatures: DataFrame, item: str, bands: int, rows: int, signature: str = "signature"
) -> DataFrame:
    """``artist_a, artist_b``: items that agree on all slots of at least one band.

    Items with the same (band, key) are joined on it. Two sets at Jaccard
    similarity ``s`` become candidates with probability ``1 - (1 - s^rows)^bands``.
    """
    keyed = lsh_buckets(signatures, item, bands, rows, signature)
    l = keyed.select(F.col(item).alias("artist_a"), "_band", "_key")
    r = keyed.select(F.col(item).alias("artist_b"), "_band", "_key")
    return (
        l.join(r, ["_band", "_key"]).where(F.col("artist_a") < F.col("artist_b")).select("artist_a", "artist_b").distinct()
    )


def similar_pairs(
    df: DataFrame,
    item: str,
    member: str,
    max_distance: float = 0.5,
    min_fraction: float = 0.01,
    min_members: int = 2,
    bands: int = 40,
    rows: int = 3,
    seed: int = 7,
) -> DataFrame:
    """``artist_a, artist_b, distance``: pairs of qualifying items closer than
    ``max_distance``, found without comparing every pair.

    Candidates come from LSH bands over a wide signature, are pruned by set
    sizes (Jaccard similarity is at most the ratio of the sizes) and are then
    verified exactly, so no false pair is returned. With 40 bands of 3 rows, a
    pair at distance 0.5 is found with probability 0.995 and one at 0.3 with
    probability above 0.9999.
    """
    edges, _, heads = _heads(df, item, member, min_fraction, min_members)
    family: HashFamily = wide_family(bands * rows, seed)
    q_edges = edges.join(heads.select(item), item, "left_semi")
    sigs = minhash_signatures(q_edges, item, member, family)
    cand = lsh_candidate_pairs(sigs, item, bands, rows)
    sim = 1.0 - max_distance
    sized = (
        cand.join(heads.select(F.col(item).alias("artist_a"), F.col("n_users").alias("_na")), "artist_a")
        .join(heads.select(F.col(item).alias("artist_b"), F.col("n_users").alias("_nb")), "artist_b")
        .where(F.least("_na", "_nb").cast("double") > F.lit(sim) * F.greatest("_na", "_nb").cast("double"))
    )
    ea = q_edges.select(F.col(item).alias("artist_a"), F.col(member).alias("_m"))
    eb = q_edges.select(F.col(item).alias("artist_b"), F.col(member).alias("_m"))
    common = (
        sized.select("artist_a", "artist_b")
        .join(ea, "artist_a")
        .join(eb, ["artist_b", "_m"])
        .groupBy("artist_a", "artist_b")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    scored = common.join(sized, ["artist_a", "artist_b"]).withColumn(
        "distance", jaccard_distance(F.col("_c"), F.col("_na") + F.col("_nb") - F.col("_c"))
    )
    return scored.where(F.col("distance") < F.lit(float(max_distance))).select("artist_a", "artist_b", "distance")
