"""Near-duplicate documents by SimHash, with pigeonring candidate filtering.

A document's fingerprint has a bit set if that bit is set in more than half of
its word shingles' XXH64 values. Documents whose fingerprints differ in few
bits are near copies.

The 64 bits form a ring of eight segments. If two fingerprints differ in at
most ``t`` bits in total, then from some segment on every chain of ``l``
consecutive segments differs in at most ``l * t / 8`` bits. For three bits that
means that two segments are equal and at most one of the next three differs.
Each such chain, without the segment that may differ, is a join key, so only
pairs whose chain stays within its budgets are compared in full: 32 equal bits
instead of the 16 that plain blocks would ask for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setlens.llm.hamming import crowded_buckets, linked_groups
from setlens.storage import stored

SEGMENTS, SEGMENT_BITS = 8, 8
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The unsigned fingerprint of a UTF-8 text; 0 if it has no words. Only A-Z are lower-cased."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, total, _CHUNK):
        some = words[at : at + _CHUNK + size - 1]
        shingles = map(b" ".join, zip(*(some[i:] for i in range(size))))
        hashes = np.array([xxhash.xxh64_intdigest(x, 42) for x in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def _fingerprints(shingle_words: int):
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = np.fromiter((fingerprint(x.as_py() or b"", shingle_words) for x in texts), np.uint64, len(texts))
            columns = [batch.column("doc_id"), batch.column("row"), pa.array(found.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "fp"])

    return compute


def chain_keys(fp: Column, max_bits: int) -> Column:
    """An array of keys; fingerprints within ``max_bits`` (1 to 7) of each other share one at least."""
    budget = [length * max_bits // SEGMENTS for length in range(SEGMENTS + 1)]
    length = max(n for n in range(1, SEGMENTS + 1) if budget[n] <= 1)
    free = [i for i in range(length) if budget[i + 1] == 1] or [None]
    keys = []
    for start in range(SEGMENTS):
        turn = start * SEGMENT_BITS
        turned = F.shiftleft(fp, turn).bitwiseOR(F.shiftrightunsigned(fp, 64 - turn)) if turn else fp
        for skipped in free:
            equal = [i for i in range(length) if i != skipped]
            mask = sum(0xFF << 64 - SEGMENT_BITS * (i + 1) for i in equal)
            signed = mask - (1 << 64) if mask >> 63 else mask
            keys.append(F.xxhash64(F.lit(start), F.lit(skipped or 0), turned.bitwiseAND(F.lit(signed))))
    return F.array(*keys)


def _row_key():
    return F.xxhash64("doc_id", "text")


def simhash_groups(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id, row, fp, component_id, first_row`` for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id of all documents reachable over links of
    at most ``max_bits`` (1 to 7) differing bits, and ``first_row`` the hash of that
    document's id and text. A null text counts as empty, and texts without words all
    have fingerprint 0. Repeated rows keep their own row. A null id stays null and
    never names a group that has another id.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), _row_key().alias("row"), "text")
    marked = stored(keyed.mapInArrow(_fingerprints(shingle_words), "doc_id long, row long, fp long"))
    document = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "row")
    distinct = stored(marked.groupBy("fp").agg(F.min(document).alias("first")))
    crowded = crowded_buckets(distinct.select(F.col("fp").alias("id"), "fp"), chain_keys(F.col("fp"), max_bits))
    groups = linked_groups(crowded, max_bits)
    named = distinct.join(groups.withColumnRenamed("id", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    first = named.groupBy("component").agg(F.min("first").alias("smallest"))
    of_print = named.join(first, "component").select("fp", "smallest")
    return marked.join(of_print, "fp").select(
        "doc_id", "row", "fp", F.col("smallest.doc_id").alias("component_id"), F.col("smallest.row").alias("first_row")
    )


def one_of_each_group(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The row with the smallest id of each group of near copies, with all columns of ``docs``."""
    kept = simhash_groups(docs, shingle_words, max_bits).select(F.col("first_row").alias("row")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), _row_key().alias("row"))  # so that no column names clash
    return rows.join(kept, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")
