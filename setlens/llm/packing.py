"""Packs documents into training windows with their lexical neighbours.

A document's ids, and an end id, are first cut into whole windows. What is left
of each document, less than a window, is packed with similar remainders: a
sharded inverted index scores the unused documents of a shard against a seed
with BM25, and the best ones fill the seed's window. The last one is cut where
the window ends, and its rest is the next seed. So all windows but the last of
each shard are full.

Remainders are sorted by their rarest ids (byte-pair ids grow as merges get
rarer), so a shard holds texts with common words. Document frequencies and
lengths come from all remainders; they need one number for each vocabulary
entry, however large the corpus is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlens.llm.batches import gather, slices, small_batches
from setlens.llm.tokens import encoder
from setlens.storage import new_run_dir

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PACKED = PIECES + ", sequence_id long, offset long"
SHARD = 2048
COMMON = 1024
K1, B = 1.2, 0.75


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4").tobytes())


def _rarest(rest: np.ndarray) -> tuple[int, int]:
    """The two highest ids."""
    rare = int(rest.max())
    others = rest[rest != rare]
    return rare, int(others.max()) if len(others) else 0


def _cut(tokenizer: str, window: int, end_id: int):
    """Rows of whole windows (``rest`` null) and of remainders, which carry their ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, "text", 1 << 22):
                ids, counts = encode.encode(part.column("text"))
                ids = np.ascontiguousarray(np.insert(ids, np.cumsum(counts), end_id), "<u4")
                counts += 1
                pieces = -(-counts // window)
                of = np.repeat(np.arange(len(counts)), pieces)
                start = (np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
                length = np.minimum(counts[of] - start, window)
                first = (np.cumsum(counts) - counts)[of] + start
                whole = length == window
                crc = np.zeros(len(of), np.int64)
                for i in np.flatnonzero(whole):
                    crc[i] = zlib.crc32(ids[first[i] : first[i] + window])
                sizes = np.where(whole, 0, length)
                offsets = np.concatenate(([0], np.cumsum(sizes * 4))).astype(np.int32)
                here = pa.array(~whole)
                rests = pa.Array.from_buffers(
                    pa.binary(), len(of), [here.buffers()[1], pa.py_buffer(offsets), pa.py_buffer(gather(ids, first, sizes))]
                )
                rare = np.zeros((len(of), 2), np.int64)
                for i in np.flatnonzero(~whole):
                    rare[i] = _rarest(ids[first[i] : first[i] + length[i]])
                columns = [start, length, crc, counts[of]]
                columns = [part.column("doc_id").take(pa.array(of)), *map(pa.array, columns), rests, *map(pa.array, rare.T.copy())]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "rest", "rare", "next_rare"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return cut


def _distinct_ids(rests: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(ids, texts, counts, lengths)``: each id of each text once, in order of ids, with its count."""
    parts = [np.frombuffer(x.as_py(), np.uint32) for x in rests]
    lengths = np.array([len(x) for x in parts], np.int64)
    owner = np.repeat(np.arange(len(parts)), lengths)
    joined = np.concatenate(parts).astype(np.int64) * len(parts) + owner
    pairs, counts = np.unique(joined, return_counts=True)
    return pairs // len(parts), pairs % len(parts), counts, lengths


def _id_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: remainders that hold each id; id -1 counts remainders and id -2 their total length."""
    found = np.zeros(0, np.int64)
    documents = tokens = 0
    for batch in batches:
        for at in range(0, len(batch), SHARD):
            ids, _, _, lengths = _distinct_ids(batch.column("rest").slice(at, SHARD))
            more = np.bincount(ids)
            if len(more) > len(found):
                found, more = more, found
            found[: len(more)] += more
            documents, tokens = documents + len(lengths), tokens + int(lengths.sum())
    ids = np.flatnonzero(found)
    columns = [np.concatenate((ids, [-1, -2])), np.concatenate((found[ids], [documents, tokens]))]
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "n"])


class InvertedIndex:
    """BM25 postings of one shard, with frequencies of the whole corpus.

    The ``COMMON`` ids that most texts hold have a row of impacts for all texts instead of postings.
    """

    def __init__(self, rests: pa.Array, weights: np.ndarray, mean_length: float):
        ids, texts, counts, self.lengths = _distinct_ids(rests)
        norm = K1 * (1 - B + B * self.lengths / mean_length)
        impacts = weights[ids] * counts * (K1 + 1) / (counts + norm[texts])
        new = np.diff(ids, prepend=-1) != 0
        starts = np.flatnonzero(new)
        sizes = np.diff(starts, append=len(ids))
        order = np.argsort(-sizes, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        term = place[np.cumsum(new) - 1]  # terms are numbered from the most common one
        common = term < COMMON
        self._rows = np.zeros((min(COMMON, len(order)), len(self.lengths)))
        self._rows[term[common], texts[common]] = impacts[common]
        self._postings = [(texts[a : a + n], impacts[a : a + n]) for a, n in zip(starts[order[COMMON:]], sizes[order[COMMON:]])]
        by_text = np.lexsort((term, texts))
        self._terms = term[by_text]
        self._term_starts = np.searchsorted(texts[by_text], np.arange(len(self.lengths) + 1))

    def scores(self, text: int) -> np.ndarray:
        """The BM25 score of every text of the shard for the ids of ``text``."""
        scores = np.zeros(len(self.lengths))
        for term in self._terms[self._term_starts[text] : self._term_starts[text + 1]].tolist():
            if term < COMMON:
                scores += self._rows[term]
            else:
                texts, impacts = self._postings[term - COMMON]
                scores[texts] += impacts
        return scores


def fill_windows(index: InvertedIndex, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """``(text, start, length, sequence, offset)``: each text of the shard in one or more pieces."""
    n = len(index.lengths)
    used = np.zeros(n, bool)
    taken = np.zeros(n, np.int64)
    first, cut, sequence = 0, None, 0
    while True:
        while first < n and used[first]:
            first += 1
        if first == n:
            return
        current, filled, scores = first if cut is None else cut, 0, None
        while True:
            length = min(int(index.lengths[current] - taken[current]), window - filled)
            yield current, int(taken[current]), length, sequence, filled
            taken[current] += length
            filled += length
            used[current] = taken[current] == index.lengths[current]
            if filled == window:
                break
            if scores is None:
                scores = index.scores(current)
                scores[used] = -1
            scores[current] = -1
            current = int(np.argmax(scores))
            if scores[current] < 0:
                break
        cut = None if used[current] else current  # the rest of a cut text leads the next window
        sequence += 1


def _pack(window: int, weights: np.ndarray, mean_length: float):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        sequences = 0
        waiting: list[pa.RecordBatch] = []

        def shard(rows: pa.Table) -> pa.RecordBatch:
            nonlocal sequences
            rows = rows.combine_chunks()
            rests = rows.column("rest").combine_chunks()
            ids = [np.frombuffer(x.as_py(), np.uint32) for x in rests]
            doc_ids, starts, totals = (rows.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens"))
            out, last = [], -1
            for text, start, length, sequence, offset in fill_windows(InvertedIndex(rests, weights, mean_length), window):
                crc = _crc(ids[text][start : start + length])
                own = ((task << 32 | sequences + sequence) << 1) | 1
                out.append((doc_ids[text], starts[text] + start, length, crc, totals[text], own, offset))
                last = sequence
            sequences += last + 1
            names = [x.split()[0] for x in PACKED.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names)

        for batch in batches:
            waiting.append(batch)
            while sum(map(len, waiting)) >= SHARD:
                rows = pa.Table.from_batches(waiting)
                yield shard(rows.slice(0, SHARD))
                waiting = rows.slice(SHARD).to_batches()
        if any(map(len, waiting)):
            yield shard(pa.Table.from_batches(waiting))

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Packs ``docs`` (doc_id, text) and returns a row for each piece of a document.

    ``start`` and ``length`` say which of the document's ``doc_tokens`` ids the
    piece holds, ``ids_crc32`` is the checksum of these as little-endian 32-bit
    integers, and ``sequence_id`` and ``offset`` say where the piece lies. A null
    text counts as empty and keeps its end id. Rows with equal or null ids are
    packed as documents of their own.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "packing")
    schema = PIECES + ", rest binary, rare long, next_rare long"
    with small_batches(spark):
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_cut(tokenizer, window, end_id), schema).write.parquet(path)
    cut = spark.read.schema(schema).parquet(path)
    rests = cut.where("rest IS NOT NULL")
    counted = rests.select("rest").mapInArrow(_id_frequencies, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    found = {r.id: r.n for r in counted.collect()}  # one row a vocabulary entry at most
    documents, tokens = found.pop(-1, 0), found.pop(-2, 0)
    frequency = np.zeros(max(found, default=0) + 1)
    frequency[list(found)] = list(found.values())
    weights = np.log1p((documents - frequency + 0.5) / (frequency + 0.5))
    whole = cut.where("rest IS NULL").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        F.shiftleft(F.monotonically_increasing_id(), 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
    )
    by_words = ["rare", "next_rare", "doc_id", "start"]
    sorted_rests = rests.repartitionByRange(*by_words).sortWithinPartitions(*by_words)
    return whole.unionByName(sorted_rests.mapInArrow(_pack(window, weights, tokens / max(1, documents)), PACKED))
