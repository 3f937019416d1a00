"""Documents linked by the Jaccard similarity of their word shingles, by blocked sparse matrix products.

Documents are the rows and shingles the columns of a sparse incidence matrix; its
product with its own transpose counts the shingles that two documents share. Most of
that product is never computed:

1. Documents with equal shingle sets are one class and count once.
2. A similar pair shares a shingle among the rarest fifth of both sets. So each class is
   listed under these few shingles only.
3. Where few classes share a shingle, all their pairs are counted. The number of common rare
   shingles, their places and the sizes of both sets bound the whole overlap, so most pairs
   that merely share a passage are dropped.
4. Classes that share a shingle with many others form a family, such as the copies of one
   text. All are compared with the first one under each shingle, which links nearly all of them.
5. What is left of a family is compared with all of it in blocks. A block holds classes of about
   the same size, since sets of too different sizes can't be similar, and its matrix product
   accumulates their overlaps.

Rare means rare in all documents: shingles are counted in 2^32 slots, and the most
frequent slots are known to every task. The order only steers the work. Any order finds
the same links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from setlens.llm.batches import slices, word_codes
from setlens.llm.joins import sized
from setlens.operators.components import connected_components
from setlens.storage import stored

#: Slots are counted in parts of 2^20, and at most so many frequent slots are sent to the tasks.
PART_BITS, MAX_FREQUENT = 20, 1 << 20
#: A slot is frequent from 2^4 documents on.
LOWEST_LEVEL = 4
#: Shingles and classes on one side of a block, on average.
BLOCK_SHINGLES, BLOCK_ROWS = 1 << 20, 2048
_COLUMNS = 4096
#: Up to so many classes that share a shingle are paired.
FEW = 16
#: Hashes have 57 bits, so that a level fits in front of them.
HASH_BITS = 57
_SHIFT, _SLOT = np.uint64(64 - HASH_BITS), np.uint64(HASH_BITS - 32)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes. Only A-Z are lower-cased.

    A text with fewer than ``size`` words has one shingle, the whole text, and one without words has none.
    """
    codes, offsets, words = word_codes(pc.ascii_lower(pc.fill_null(texts, "")))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_pylist()), np.uint64, len(words))[codes]
    factors = np.array([xxhash.xxh3_64_intdigest(f"{i}") | 1 for i in range(size)], np.uint64)
    summed = np.zeros(len(codes), np.uint64)
    for i in range(min(size, len(codes))):
        summed[: len(codes) - i] += hashes[i:] * factors[i]
    summed = (summed ^ (summed >> np.uint64(31))) * factors[0]
    found = []
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if stop - start >= size:
            found.append(np.unique(summed[start : stop - size + 1] >> _SHIFT))
        else:  # the number of words keeps it apart from longer shingles
            own = hashes[start:stop] * factors[: stop - start]
            found.append((own.sum(keepdims=True) * factors[-1:] + np.uint64(stop - start))[: stop - start] >> _SHIFT)
    return found


def _count_slots(size: int):
    """Rows of ``part, slots``: the slots of a task's shingles, cut into parts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(sets: list[np.ndarray]) -> pa.RecordBatch:
            slots = np.sort((np.concatenate(sets) >> _SLOT).astype(np.uint32))
            parts = slots >> PART_BITS
            starts = np.flatnonzero(np.diff(parts, prepend=parts[0] ^ 1))
            cut = [x.tobytes() for x in np.split(slots, starts[1:])]
            return pa.RecordBatch.from_arrays([pa.array(parts[starts], pa.int32()), pa.array(cut, pa.binary())], ["part", "slots"])

        waiting: list[np.ndarray] = []
        for batch in batches:
            for some in slices(batch, "text"):
                waiting += [x for x in shingle_sets(some.column("text"), size) if len(x)]
                if sum(map(len, waiting)) > 1 << 22:
                    yield packed(waiting)
                    waiting = []
        if waiting:
            yield packed(waiting)

    return count


def _frequent_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``slot, level`` of slots with many documents; the level is the logarithm of their number."""

    def listed(part: int, counts: np.ndarray) -> pa.RecordBatch:
        own = np.flatnonzero(counts >= 1 << LOWEST_LEVEL)
        slots = own + (part << PART_BITS)
        return pa.RecordBatch.from_arrays([pa.array(slots, pa.int64()), pa.array(np.log2(counts[own]).astype(np.int32))], ["slot", "level"])

    current, counts = None, None
    for batch in batches:
        for part, slots in zip(batch.column("part").to_pylist(), batch.column("slots")):
            if part != current:
                if counts is not None:
                    yield listed(current, counts)
                current, counts = part, np.zeros(1 << PART_BITS, np.int64)
            own, n = np.unique(np.frombuffer(slots.as_buffer(), np.uint32) & np.uint32((1 << PART_BITS) - 1), return_counts=True)
            counts[own] += n
    if counts is not None:
        yield listed(current, counts)


def _rare_first(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent slots in order, ``MAX_FREQUENT`` at most, and their levels."""
    slots = docs.select("text").mapInArrow(_count_slots(size), "part int, slots binary")
    slots = slots.repartition("part").sortWithinPartitions("part")
    frequent = stored(slots.mapInArrow(_frequent_slots, "slot long, level int"), "frequent-shingles")
    lowest, total = 64, 0
    for level, n in sorted(frequent.groupBy("level").count().collect(), reverse=True):  # one row a level, 60 at most
        total += n
        if total > MAX_FREQUENT:
            break
        lowest = level
    known = frequent.where(F.col("level") >= lowest).toPandas().sort_values("slot")
    return known["slot"].to_numpy(np.uint32), known["level"].to_numpy(np.uint64)


def _list_rare(size: int, percent: int, frequent):
    """``doc_id, set_key, n, rare``: the key stands for the whole set, ``rare`` has its rarest shingles in order."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, levels = frequent.value
        for batch in batches:
            for some in slices(batch, "text"):
                keys, rare = [], []
                sets = shingle_sets(some.column("text"), size)
                for own in sets:
                    keys.append(xxhash.xxh3_128_digest(own.tobytes()))
                    n = len(own)
                    if len(slots) and n:
                        mine = (own >> _SLOT).astype(np.uint32)
                        at = np.minimum(np.searchsorted(slots, mine), len(slots) - 1)
                        own = np.sort(np.where(slots[at] == mine, levels[at], np.uint64(0)) << np.uint64(HASH_BITS) | own)
                    rare.append(own[: n - -(-percent * n // 100) + 1].view(np.int64))
                offsets = np.cumsum([0, *map(len, rare)])
                listed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(rare)))
                columns = [some.column("doc_id"), pa.array(keys, pa.binary()), pa.array([*map(len, sets)], pa.int64()), listed]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "set_key", "n", "rare"])

    return find


def _whole_sets(size: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, "text"):
                sets = shingle_sets(some.column("text"), size)
                keys = [xxhash.xxh3_128_digest(own.tobytes()) for own in sets]
                offsets = np.cumsum([0, *map(len, sets)])
                values = pa.array(np.concatenate(sets).view(np.int64))
                columns = [pa.array(keys, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)]
                yield pa.RecordBatch.from_arrays(columns, ["set_key", "shingles"])

    return find


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``left`` shares with each of ``right``: a sparse matrix product, some columns at a time."""
    values, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    split = sum(map(len, left))
    rows = [np.repeat(np.arange(len(x)), [*map(len, x)]) for x in (left, right)]
    columns = [column[:split], column[split:]]
    both = np.isin(np.arange(len(values)), columns[0]) & np.isin(np.arange(len(values)), columns[1])
    number = np.where(both, np.cumsum(both) - 1, -1)
    sides = []
    for row, own in zip(rows, columns):
        own = number[own]
        order = np.argsort(own, kind="stable")
        sides.append((row[order], own[order]))
    shared = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(both.sum()), _COLUMNS):
        dense = []
        for (row, own), n in zip(sides, shared.shape):
            a, b = np.searchsorted(own, (first, first + _COLUMNS))
            block = np.zeros((n, _COLUMNS), np.float32)
            block[row[a:b], own[a:b] - first] = 1
            dense.append(block)
        shared += dense[0] @ dense[1].T
    return shared.astype(np.int64)


def spanning_links(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """``(row, column)`` of enough links to connect what ``linked``, a matrix of links, connects."""
    new_rows, new_columns = np.ones(linked.shape[0], bool), np.ones(linked.shape[1], bool)
    for start in range(len(new_rows)):
        waiting = [start] if new_rows[start] else []
        new_rows[start] = False
        while waiting:
            row = waiting.pop()
            columns = np.flatnonzero(linked[row] & new_columns)
            new_columns[columns] = False
            yield from ((row, c) for c in columns.tolist())
            rows = np.flatnonzero(linked[:, columns].any(axis=1) & new_rows)
            new_rows[rows] = False
            yield from ((r, int(columns[np.argmax(linked[r, columns])])) for r in rows.tolist())
            waiting += rows.tolist()


def _link_block(percent: int):
    def link(table: pa.Table) -> pa.Table:
        sides = [table.filter(pc.equal(table.column("odd"), odd)) for odd in (True, False)]
        sets = [[x.values.to_numpy() for x in side.column("shingles")] for side in sides]
        ids, sizes = ([side.column(c).to_numpy() for side in sides] for c in ("id", "n"))
        found = []
        if sets[0] and sets[1]:
            shared = overlaps(*sets)
            union = sizes[0][:, None] + sizes[1][None, :] - shared
            linked = (100 * shared >= percent * union) & (ids[0][:, None] != ids[1][None, :])
            found = [(int(ids[0][a]), int(ids[1][b])) for a, b in spanning_links(linked)]
        columns = list(zip(*found)) or [[], []]
        return pa.table({"a": pa.array(columns[0], pa.int64()), "b": pa.array(columns[1], pa.int64())})

    return link


def _band(n: str, percent: int) -> Column:
    """Sets of similar pairs lie in the same or in neighbouring bands."""
    return F.floor(F.log(F.col(n)) / F.log(F.lit(100 / percent)) + 1e-9).cast("int")


def _links_in_blocks(members: DataFrame, percent: int) -> DataFrame:
    """``a, b``: enough links to connect each ``odd`` member with all similar members of its family.

    ``members`` has ``id, family, odd, n, shingles``. Families without an odd member are left out.
    """
    unsure = stored(members.where("odd").select("family").distinct())
    members = members.join(sized(unsure), "family", "left_semi").withColumn("band", _band("n", percent))
    parts = F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_ROWS)).cast("int").alias("parts")
    sides = []
    for side, rows in (("l", members.where("odd")), ("r", members)):
        size = rows.groupBy("family", "band").agg(parts)
        sides.append(size.select("family", F.col("band").alias(f"{side}_band"), F.col("parts").alias(f"{side}_parts")))
    blocks = sides[0].join(sides[1], "family").where("abs(l_band - r_band) <= 1")
    for side in "lr":
        blocks = blocks.withColumn(f"{side}_part", F.explode(F.sequence(F.lit(0), F.col(f"{side}_parts") - 1)))
    blocks = stored(blocks, "jaccard-blocks")

    def placed(rows: DataFrame, side: str, odd: bool) -> DataFrame:
        own = blocks.withColumnsRenamed({f"{side}_band": "band"})
        part = F.pmod(F.hash("id"), F.col(f"{side}_parts")) == F.col(f"{side}_part")
        block = F.struct("family", *[F.col("band" if x == f"{side}_band" else x) for x in ("l_band", "l_part", "r_band", "r_part")])
        return rows.join(own, ["family", "band"]).where(part).select(F.xxhash64(block).alias("block"), F.lit(odd).alias("odd"), "id", "n", "shingles")

    dealt = placed(members.where("odd"), "l", True).unionByName(placed(members, "r", False))
    return dealt.groupBy("block").applyInArrow(_link_block(percent), "a long, b long")


def _similar(shared: Column, percent: int) -> Column:
    return 100 * shared >= percent * (F.col("n_a") + F.col("n_b") - shared)


def _sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` for each side of a pair, the id as ``a`` or ``b`` and the other columns with ``_a`` or ``_b``."""
    others = [c for c in rows.columns if c != "id"]
    return tuple(rows.select(F.col("id").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in others]) for x in "ab")


def _candidates(classes: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a, b`` that may be similar, and ``id, family`` of classes that share shingles with many others."""
    listed = classes.select("id", F.posexplode("shingles").alias("at", "shingle"))
    same = Window.partitionBy("shingle")
    counted = listed.select("*", F.min("id").over(same).alias("first"), F.count(F.lit(1)).over(same).alias("times"))
    crowded = stored(counted.where("times > 1"), "common-shingles")

    stars = crowded.where((F.col("times") > FEW) & (F.col("first") < F.col("id")))
    stars = stored(stars.select(F.col("first").alias("a"), F.col("id").alias("b")).distinct(), "families")
    families = stored(connected_components(stars, "a", "b").select(F.col("node").alias("id"), F.col("component").alias("family")))

    sizes = classes.select("id", "n", F.size("shingles").alias("rare"), F.element_at("shingles", -1).alias("end"))
    sizes = sized(stored(sizes.join(sized(families), "id", "left").withColumn("family", F.isnotnull("family"))))
    left, right = _sides(crowded.where(F.col("times") <= FEW).select("id", "at", "shingle"))
    common = left.join(right, F.col("shingle_a") == F.col("shingle_b")).where("a < b")
    common = common.groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"), F.max("at_a").alias("at_a"), F.max("at_b").alias("at_b"))
    for side, of in zip("ab", _sides(sizes)):
        common = common.join(of, side)
    # Nothing else is common up to the last common one, nor up to the nearer end of the rare ones.
    behind = F.when(F.col("end_a") <= F.col("end_b"), F.col("n_a") - F.col("rare_a")).otherwise(F.col("n_b") - F.col("rare_b"))
    most = F.col("common") + F.least(F.col("n_a") - F.col("at_a") - 1, F.col("n_b") - F.col("at_b") - 1, behind)
    pairs = common.where((F.col("family_a") & F.col("family_b")) | _similar(most, percent)).select("a", "b")
    return stored(pairs.union(stars).distinct(), "candidates"), families


def jaccard_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (doc_id, text).

    Two documents are linked if they share at least ``percent`` of their distinct shingles, and
    ``component_id`` is the smallest id that can be reached over links. Words stand between ASCII
    white space. A text of fewer words than a shingle is one shingle. Texts without words, null
    texts too, have no shingles and no links. Repeated rows keep their own row, and a null id
    never names a group that has another id.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    frequent = docs.sparkSession.sparkContext.broadcast(_rare_first(docs, shingle_words))
    schema = "doc_id long, set_key binary, n long, rare array<long>"
    rows = docs.mapInArrow(_list_rare(shingle_words, percent, frequent), schema)
    rows = stored(rows.withColumn("id", F.monotonically_increasing_id()), "shingled")
    # One row stands for each class, so its shingles are neither moved nor stored again.
    classes = stored(rows.where("n > 0").groupBy("set_key").agg(F.min("id").alias("id"), F.first("n").alias("n")), "shingle-sets")
    listed = rows.join(sized(stored(classes.select("id"))), "id", "left_semi").select("id", "n", F.col("rare").alias("shingles"))

    candidates, families = _candidates(listed, percent)
    wanted = stored(candidates.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    wanted = stored(classes.select("id", "set_key", "n").join(sized(wanted), "id"))
    sets = docs.select("text").mapInArrow(_whole_sets(shingle_words), "set_key binary, shingles array<long>")
    sets = sets.join(sized(wanted.select("set_key")), "set_key", "left_semi").groupBy("set_key").agg(F.first("shingles").alias("shingles"))
    sets = stored(wanted.join(sets, "set_key").drop("set_key"), "whole-sets")

    left, right = _sides(sets)
    compared = candidates.join(left, "a").join(right, "b")
    links = stored(compared.where(_similar(F.size(F.array_intersect("shingles_a", "shingles_b")), percent)).select("a", "b"), "links")
    groups = connected_components(links, "a", "b").select(F.col("node").alias("id"), F.col("component").alias("part"))
    parts = stored(families.join(groups, "id", "left").withColumn("part", F.coalesce("part", "id")))
    largest = parts.groupBy("family", "part").count().groupBy("family").agg(F.max_by("part", F.struct("count", "part")).alias("main"))
    odd = stored(parts.join(largest, "family").select("id", "family", (F.col("part") != F.col("main")).alias("odd")))
    more = _links_in_blocks(sets.join(sized(odd), "id"), percent)
    groups = connected_components(links.union(more), "a", "b")

    named = classes.select("set_key", "id").join(sized(groups), F.col("id") == F.col("node"), "left")
    grouped = rows.select("doc_id", "set_key", "n").join(named.select("set_key", F.coalesce("component", "id").alias("group")), "set_key", "left")
    grouped = stored(grouped.select("doc_id", "n", "group"), "jaccard-groups")
    smallest = grouped.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "group", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id")
    )
