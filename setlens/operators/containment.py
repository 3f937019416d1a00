"""Sets that lie almost wholly inside larger ones.

Jaccard distance hides such pairs when the sizes differ. The search is exact. Counting
common members over a shuffle would send a row for nearly every two sets that share one.
So the items are dealt into parts instead, and a task counts all common members of the
sets of two parts. Only the sets themselves are sent, once for each part, and only pairs
that lie inside each other come out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlens.operators.numbering import numbered
from setlens.operators.sets import distinct_edges
from setlens.storage import stored

#: Set members in each part of the items, on average. A task holds two parts.
PART_MEMBERS = 1 << 24
#: Parts at least, so that small tables are spread over tasks too.
LEAST_PARTS = 6
#: Members of other sets that are counted at a time.
_HITS = 1 << 21


def _common(sets: np.ndarray, starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """How often each number below ``size`` occurs in the stretches ``sets[start:start + length]``."""
    counts = np.zeros(size, np.int64)
    ends = np.cumsum(lengths)
    first = 0
    while first < len(ends):
        before = ends[first] - lengths[first]
        last = max(first + 1, int(np.searchsorted(ends, before + _HITS, side="right")))
        own = lengths[first:last]
        at = np.repeat(starts[first:last] - (ends[first:last] - own - before), own)
        at += np.arange(len(at))
        counts += np.bincount(sets[at], minlength=size)
        first = last
    return counts


def _pairs_of_parts(min_share: float, parts: int):
    def count(smalls: pa.Table, larges: pa.Table) -> pa.Table:
        """``small, large, common`` for sets by item and sets by member whose items all belong to one part."""
        found = [np.empty((3, 0), np.int64)]
        if len(smalls) and len(larges):
            by_member = larges.column("items").combine_chunks()
            offsets = by_member.offsets.to_numpy().astype(np.int64)
            items = by_member.values.to_numpy()
            part = int(items[offsets[0]]) % parts
            items = items // parts  # numbers of one part without gaps
            size = int(items.max()) + 1
            members = larges.column("member").to_numpy()
            by_item = smalls.column("members").combine_chunks()
            bounds, listed = by_item.offsets.to_numpy(), by_item.values.to_numpy()
            row_of = np.full(max(int(members.max()), int(listed.max())) + 1, -1, np.int32)
            row_of[members] = np.arange(len(members))
            for small, start, stop in zip(smalls.column("item").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                rows = row_of[listed[start:stop]]
                rows = rows[rows >= 0]
                common = _common(items, offsets[rows], offsets[rows + 1] - offsets[rows], size)
                large = np.flatnonzero(common / (stop - start) >= min_share)
                found.append(np.stack((np.full(len(large), small), large * parts + part, common[large])))
        columns = np.concatenate(found, axis=1)
        return pa.table([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int32()), pa.array(columns[2])], ["small", "large", "common"])

    return count


def contained_sets(df: DataFrame, item: str, member: str, min_share: float = 0.8, min_members: int = 5) -> DataFrame:
    """``small, large, common, n_members, share`` for every item whose set lies to ``min_share`` in a larger one.

    ``n_members`` is the size of the smaller set, at least ``min_members``, and ``share`` the part of
    it that both have. ``min_share`` must be above 0.5. Sets of equal size form no pair.
    """
    if min_share <= 0.5:
        raise ValueError("min_share must be above 0.5")
    edges = distinct_edges(df, item, member).select(F.col(item).alias("item"), F.col(member).alias("member"))
    edges = named = stored(edges, "edges")
    for side in ("item", "member"):
        numbers = stored(numbered(named.select(F.col(side).alias("name"))), f"{side}-numbers")
        edges = edges.join(numbers.withColumnRenamed("name", side), side).drop(side).withColumnRenamed("no", side)
        names = numbers if side == "item" else names
    edges = stored(edges, "numbered-edges")
    sizes = stored(edges.groupBy("item").agg(F.count(F.lit(1)).alias("n")).join(names.withColumnRenamed("no", "item"), "item"), "sizes")

    parts = max(LEAST_PARTS, edges.count() // PART_MEMBERS + 1)
    part, each = F.pmod("item", F.lit(parts)), F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    smalls = edges.groupBy("item").agg(F.collect_list("member").alias("members")).where(F.size("members") >= min_members)
    smalls = smalls.select("item", "members", each.alias("other")).withColumn("pair", part * parts + F.col("other"))
    larges = edges.groupBy("member", part.alias("part")).agg(F.collect_list("item").alias("items"))
    larges = larges.select("member", "items", "part", each.alias("other")).withColumn("pair", F.col("other") * parts + F.col("part"))
    both = smalls.select("pair", "item", "members").groupBy("pair").cogroup(larges.select("pair", "member", "items").groupBy("pair"))
    found = stored(both.applyInArrow(_pairs_of_parts(min_share, parts), "small int, large int, common long"), "contained")

    small, large = (sizes.select(F.col("item").alias(x), F.col("name").alias(f"{x}_name"), F.col("n").alias(f"n_{x}")) for x in ("small", "large"))
    pairs = found.join(small, "small").join(large, "large").where("n_large > n_small")
    return pairs.select(
        F.col("small_name").alias("small"), F.col("large_name").alias("large"), "common",
        F.col("n_small").alias("n_members"), (F.col("common") / F.col("n_small")).alias("share"),
    )
