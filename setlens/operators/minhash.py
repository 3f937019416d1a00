"""MinHash signatures: per-member hashes, per-item signatures and merging.

A signature's slot ``i`` is the minimum of slot-``i`` hash values over the
item's members. ``min`` is associative, commutative and idempotent, so
duplicates, order and partitioning never change a signature, a partial
aggregate is a valid signature, and the signature of a union is the slot-wise
minimum of the parts. The aggregation shuffles a fixed number of longs per item
and partition, never the member sets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setlens.functions.hashing import COMPAT, HashFamily, check_same_family


def _tag(col: Column, family: HashFamily, name: str) -> Column:
    return col.alias(name, metadata=family.metadata)


def member_hashes(df: DataFrame, member: str, family: HashFamily = COMPAT, out: str = "hashes") -> DataFrame:
    """``member, out``: the slot values of every distinct member."""
    distinct = df.select(member).where(F.col(member).isNotNull()).distinct()
    base = distinct.select(member, family.base(F.col(member)).alias("_b"))
    return base.select(member, _tag(F.array(*family.slots(F.col("_b"))), family, out))


def with_member_hashes(df: DataFrame, member: str, family: HashFamily = COMPAT, out: str = "hashes") -> DataFrame:
    """Add the slot values of each row's member, computed in the row; null for a null member."""
    with_base = df.withColumn("_b", family.base(F.col(member)))
    slots = F.when(F.col(member).isNotNull(), F.array(*family.slots(F.col("_b"))))
    return with_base.withColumn(out, _tag(slots, family, out)).drop("_b")


# Widest signature aggregated in one pass; beyond it slots are aggregated in
# chunks, which keeps each aggregate under Spark's code generation field limit.
MAX_SLOTS_PER_AGGREGATE = 64
SLOTS_PER_CHUNK = 32


def minhash_signatures(
    df: DataFrame, item: str, member: str, family: HashFamily = COMPAT, out: str = "signature"
) -> DataFrame:
    """``item, out``: one signature per item.

    Up to 64 slots this is a single aggregation of one ``min`` per slot. A
    wider family is aggregated per (item, chunk of 32 slots) and the chunks
    are then put together, since an aggregate with more than about 100 fields
    runs without generated code. Either way only fixed-size partial minima
    are shuffled.
    """
    rows = df.where(F.col(item).isNotNull() & F.col(member).isNotNull())
    if family.n_slots > MAX_SLOTS_PER_AGGREGATE and family.name == "wide":
        return _chunked_signatures(rows, item, member, family, out)
    base = rows.select(item, family.base(F.col(member)).alias("_b"))
    slots = base.select(item, *[s.alias(f"_s{i}") for i, s in enumerate(family.slots(F.col("_b")))])
    return slots.groupBy(item).agg(
        _tag(F.array(*[F.min(f"_s{i}") for i in range(family.n_slots)]), family, out)
    )


def _chunked_signatures(rows: DataFrame, item: str, member: str, family: HashFamily, out: str) -> DataFrame:
    n_chunks = -(-family.n_slots // SLOTS_PER_CHUNK)
    pairs = rows.select(item, member).distinct()  # repeated events would only be hashed again
    chunked = pairs.select(item, member, F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1))).alias("_c"))
    first = F.col("_c").cast("bigint") * SLOTS_PER_CHUNK
    slots = chunked.select(
        item, "_c", *[family.slot(first + j, F.col(member).cast("string")).alias(f"_s{j}") for j in range(SLOTS_PER_CHUNK)]
    )
    parts = slots.groupBy(item, "_c").agg(F.array(*[F.min(f"_s{j}") for j in range(SLOTS_PER_CHUNK)]).alias("_a"))
    whole = F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("_c", "_a"))), lambda p: p["_a"]))
    return parts.groupBy(item).agg(_tag(F.slice(whole, 1, family.n_slots), family, out))


def signatures_from_sets(
    sets: DataFrame, item: str, members: str, family: HashFamily = COMPAT, out: str = "signature"
) -> DataFrame:
    """Signatures of stored member sets, computed row by row with no shuffle.

    Members are hashed once into their base values, then each slot takes the
    minimum over them. An empty set gives a null signature.
    """
    bases = sets.select(item, F.transform(members, lambda m: family.base(m)).alias("_b"))

    def slot_min(i: int):
        return F.array_min(F.transform("_b", lambda b: family.slot(i, b)))

    sig = F.array(*[slot_min(i) for i in range(family.n_slots)])
    return bases.select(item, _tag(F.when(F.size("_b") > 0, sig), family, out))


def merge_signatures(frames: list[DataFrame], item: str, signature: str = "signature") -> DataFrame:
    """Slot-wise minimum per item over several signature tables."""
    check_same_family([(df, signature) for df in frames])
    md = frames[0].schema[signature].metadata
    n = md.get("setlens.slots")
    if n is None:
        raise ValueError(f"column {signature!r} carries no hash family; build it with minhash_signatures")
    union = reduce(lambda a, b: a.unionByName(b), [df.select(item, signature) for df in frames])
    merged = union.groupBy(item).agg(F.array(*[F.min(F.col(signature)[i]) for i in range(n)]).alias(signature))
    return merged.select(item, F.col(signature).alias(signature, metadata=md))


def slotwise_min(a: Column, b: Column) -> Column:
    """Slot-wise minimum of two signatures; a missing side counts as no members."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.zip_with(a, b, lambda x, y: F.least(x, y)))


def hash_collision_groups(hashes: DataFrame, member: str, hashes_col: str = "hashes") -> DataFrame:
    """``hashes, n_users, users``: members whose slot values are all equal.

    Such members can never be told apart by signatures of this family.
    """
    return (
        hashes.groupBy(hashes_col)
        .agg(F.count(F.lit(1)).alias("n_users"), F.sort_array(F.collect_list(member)).alias("users"))
        .where(F.col("n_users") >= 2)
    )
