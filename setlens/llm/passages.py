"""Passages that several texts share, found with a sparse suffix array.

Only suffixes at minimiser positions are kept: in every stretch of ``SPACING``
eight-word windows, the one with the smallest hash. Equal passages choose equal
positions, so each long passage is sampled in all its copies. Sampled suffixes
whose first words occur once are dropped. The rest is sorted over the cluster, and
neighbours are compared and extended word by word, to the right and to the left.

A suffix carries the hashes of as many words as are needed to decide on
``min_words``, and samples lie close enough that the spans of a longer passage
overlap. So no step ever needs two texts at once, and a passage with very many
copies costs one comparison a copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlens.llm.batches import slices, word_codes
from setlens.llm.joins import sized
from setlens.storage import new_run_dir, stored, work_root

ANCHOR, SPACING = 8, 24
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    codes, offsets, words = word_codes(texts)
    table = np.fromiter((xxhash.xxh64_intdigest(x.as_py()) for x in words.cast(pa.binary())), np.uint64, len(words))
    return table[codes], offsets


def _slide(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``size`` values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def minimisers(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(places, hashes)`` of the sampled windows of one text."""
    n = len(words) - ANCHOR + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = np.zeros(n, np.uint64)
    for i in range(ANCHOR):
        hashes = hashes * _MIX + words[i : i + n]
    hashes ^= hashes >> np.uint64(29)
    hashes *= _MIX
    spacing = min(SPACING, n)
    least = _slide(hashes, spacing, np.minimum)
    edge = np.zeros(spacing - 1, np.uint64)
    highest = _slide(np.concatenate((edge, least, edge)), spacing, np.maximum)
    places = np.flatnonzero(highest == hashes)
    return places, hashes[places]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words, offsets = _word_hashes(part.column("text"))
            found = [minimisers(words[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            sizes = [len(x) for x, _ in found]
            keys = part.column("text_key").take(pa.array(np.repeat(np.arange(len(part)), sizes)))
            places, hashes = (np.concatenate([x[i] for x in found]) for i in (0, 1))
            columns = [keys, pa.array(places, pa.int32()), pa.array(hashes.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["text_key", "place", "anchor"])


def _suffixes(min_words: int):
    """For each shared anchor, the hashes of the words from it on and, backwards, before it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 21):
                words, offsets = _word_hashes(part.column("text"))
                short = (words >> np.uint64(33)).astype(np.uint32) + np.uint32(1)  # 0 is left for the ends of texts
                lists = part.column("places")
                places = lists.flatten().to_numpy().astype(np.int64)
                owner = np.repeat(np.arange(len(part)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
                at = places + offsets[owner]
                after = at[:, None] + np.arange(min_words)
                before = at[:, None] - 1 - np.arange(SPACING)
                padded = np.concatenate((short, [np.uint32(0)]))
                right = np.where(after < offsets[owner + 1][:, None], padded[np.minimum(after, len(short))], 0)
                left = np.where(before >= offsets[owner][:, None], padded[np.maximum(before, 0)], 0)
                columns = [part.column("text_key").take(pa.array(owner)), pa.array(places, pa.int32())]
                for side in (right, left):
                    data = side.astype(">u4").tobytes()
                    columns.append(pa.FixedSizeBinaryArray.from_buffers(pa.binary(side.shape[1] * 4), len(at), [None, pa.py_buffer(data)]).cast(pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, ["text_key", "place", "suffix", "before"])

    return cut


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The length of the common prefix of each pair of rows; zeros end a text."""
    differs = (a != b) | (a == 0)
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


def _spans(rows: pa.Table, min_words: int) -> pa.Table:
    """``text_key, start, stop`` of sorted suffixes that agree with the nearest one of another text."""
    n = len(rows)
    matrix = {
        c: np.frombuffer(b"".join(rows.column(c).to_pylist()), ">u4").reshape(n, -1) for c in ("suffix", "before")
    }
    text = rows.column("text_key").combine_chunks().dictionary_encode()
    text = (text.combine_chunks() if isinstance(text, pa.ChunkedArray) else text).indices.to_numpy()
    places = rows.column("place").to_numpy().astype(np.int64)
    run = np.concatenate(([0], np.cumsum(text[1:] != text[:-1])))
    starts = np.searchsorted(run, np.arange(run[-1] + 2))
    found = []
    for other in (starts[run] - 1, starts[run + 1]):
        own = np.flatnonzero((other >= 0) & (other < n))
        near = other[own]
        right = _common(matrix["suffix"][own], matrix["suffix"][near])
        left = _common(matrix["before"][own], matrix["before"][near])
        long = right + left >= min_words
        own, right, left = own[long], right[long], left[long]
        found.append((own, places[own] - left, places[own] + right))
    own, start, stop = (np.concatenate(x) for x in zip(*found))
    keys = rows.column("text_key").take(pa.array(own))
    return pa.table([keys, pa.array(start, pa.int32()), pa.array(stop, pa.int32())], ["text_key", "start", "stop"])


_COMPARED = "text_key binary, start int, stop int, suffix binary, before binary"


def _compare(min_words: int):
    """Spans of sorted suffixes that agree with a neighbour of another text.

    Suffixes whose neighbours may lie in another task are also returned as they are,
    with their ``suffix``: the first and the last text of each task, and the row next to each.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["text_key", "start", "stop", "suffix", "before"]
        kept: pa.Table | None = None
        first = None

        def edge(rows: pa.Table) -> list[pa.RecordBatch]:
            return rows.select(["text_key", "place", "place", "suffix", "before"]).rename_columns(names).to_batches()

        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([batch])
            if kept is None:
                first = batch.column("text_key")[0]
            if first is not None:
                others = pc.index(pc.not_equal(batch.column("text_key"), first), True).as_py()
                yield from edge(rows if others < 0 else rows.slice(0, others + 1))
                first = first if others < 0 else None
            if kept is not None:
                rows = pa.concat_tables([kept, rows])
            spans = _spans(rows, min_words)
            for column in ("suffix", "before"):
                spans = spans.append_column(column, pa.nulls(len(spans), pa.binary()))
            yield from spans.to_batches()
            # The last text may go on in the next batch, so all its suffixes still lack a neighbour.
            differs = pc.not_equal(rows.column("text_key"), rows.column("text_key")[-1]).to_numpy()
            kept = rows.slice(int(np.flatnonzero(differs)[-1]) if differs.any() else 0)
        if kept is not None:
            yield from edge(kept)

    return compare


def shared_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``doc_id, passages, shared_words`` for each row of ``docs`` with a passage of ``min_words`` in another row.

    ``passages`` is a sorted array of disjoint ``(start, stop)`` word positions,
    stop excluded; words lie between ASCII white space. A text that several rows
    hold is shared as a whole if it is long enough. Null texts have no passages.
    """
    spark = docs.sparkSession
    work_root(spark)
    texts = docs.where("text IS NOT NULL").select(F.col("doc_id").cast("long"), "text", F.unhex(F.md5("text")).alias("text_key"))
    path = new_run_dir(spark, "anchors")
    texts.select("text_key", "text").mapInArrow(_anchors, "text_key binary, place int, anchor long").write.parquet(path)
    anchors = spark.read.parquet(path)
    counts = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("text_key").alias("a"), F.max("text_key").alias("b"))
    shared = counts.where("n > 1 AND a != b").select("anchor").checkpoint()
    places = anchors.join(sized(shared, 1_000_000), "anchor", "left_semi").groupBy("text_key").agg(F.collect_set("place").alias("places"))

    held = texts.join(places, "text_key").groupBy("text_key").agg(F.first("text").alias("text"), F.first("places").alias("places"))
    suffixes = held.mapInArrow(_suffixes(min_words), "text_key binary, place int, suffix binary, before binary")
    order = ["suffix", "before", "text_key", "place"]
    path = new_run_dir(spark, "suffixes")
    suffixes.write.parquet(path)
    ranged = spark.read.parquet(path).repartitionByRange(*order).sortWithinPartitions(*order)
    compared = stored(ranged.mapInArrow(_compare(min_words), _COMPARED), "compared")
    edges = compared.where("suffix IS NOT NULL").select("text_key", F.col("start").alias("place"), "suffix", "before")
    across = edges.coalesce(1).sortWithinPartitions(*order).mapInArrow(_compare(min_words), _COMPARED)  # few rows a task
    spans = compared.union(across).where("suffix IS NULL").select("text_key", "start", "stop")
    copies = texts.groupBy("text_key").agg(F.count(F.lit(1)).alias("n"), F.max(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).alias("stop"))
    whole = copies.where((F.col("n") > 1) & (F.col("stop") >= min_words)).select("text_key", F.lit(0).alias("start"), "stop")
    joined = spans.union(whole).groupBy("text_key").agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans"))

    def merge(done, span):
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        overlaps = (F.size(done) > 0) & (span["start"] <= F.try_element_at(done, F.lit(-1))["stop"])
        return F.when(overlaps, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    passages = F.aggregate("spans", F.array().cast("array<struct<start:int,stop:int>>"), merge)
    merged = joined.select("text_key", passages.alias("passages"))
    size = F.aggregate("passages", F.lit(0).cast("long"), lambda total, p: total + p["stop"] - p["start"])
    return texts.select("doc_id", "text_key").join(merged, "text_key").select("doc_id", "passages", size.alias("shared_words"))
