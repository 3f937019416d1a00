"""Arrow batches cut into slices of bounded size, and words of whole texts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, max_bytes: int = 1 << 22) -> Iterator[None]:
    """Jobs that run inside send Arrow batches of about ``max_bytes`` to Python, so that long texts don't fill the memory."""
    before = spark.conf.get(BATCH_BYTES, None)
    spark.conf.set(BATCH_BYTES, str(max_bytes))
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES) if before is None else spark.conf.set(BATCH_BYTES, before)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` with about ``max_bytes`` of text each, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space as numbers: ``(codes, offsets, dictionary)``.

    Text ``i`` has the words ``codes[offsets[i]:offsets[i + 1]]``; a code is the
    word's place in the dictionary, which holds the distinct words of all texts.
    """
    spaced = pc.replace_substring_regex(pc.fill_null(texts, ""), "[\\x09-\\x0D]", " ")
    lists = pc.split_pattern(spaced, " ")
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate(([0], np.cumsum(real)))
    offsets = before[lists.offsets.to_numpy()]
    coded = words.filter(pa.array(real)).dictionary_encode()
    return coded.indices.to_numpy(), offsets, coded.dictionary


def gather(table: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches ``table[start:start + length]`` one behind the other."""
    lengths = lengths.astype(np.int64)
    total = int(lengths.sum())
    at = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    at += np.arange(total)
    return table[at]
