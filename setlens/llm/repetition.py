"""Quality rules from repeated passages inside a document, found with suffix arrays.

The suffixes of a text's words are sorted by prefix doubling. Neighbours in that
order with a common prefix form the longest-common-prefix intervals, whose
prefixes are the maximal repeated substrings. Their spans are united. A document
is rejected if they cover too much of it or if a single one is too long.

Only suffixes whose first few words occur again in their own text can take part
in a repeat of that length, so all others leave the sort at once. The texts of a
slice are sorted together, with words made distinct between documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlens.llm.batches import slices, word_codes

SYMBOLS = b"#*$%&|<>"
_WHITE = b" \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of the rules; lengths in words.

    ``min_words`` and ``max_window_percent`` are the basic rules: too short, or too
    many words in windows of ``window`` words that occur twice. ``min_repeat`` is
    the shortest repeated substring that counts for the span rules,
    ``max_covered_percent`` the share of words that such spans may cover, and
    ``max_repeat`` the longest one allowed.
    """

    window: int = 5
    min_words: int = 10
    max_window_percent: int = 20
    min_repeat: int = 10
    max_covered_percent: int = 20
    max_repeat: int = 100


def _pair_ranks(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dense ranks of pairs in lexicographic order, and how often each rank occurs."""
    order = np.lexsort((second, first))
    a, b = first[order], second[order]
    new = np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])))[: len(order)]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new) - 1
    return ranks, np.bincount(ranks) if len(ranks) else np.empty(0, np.int64)


def repeated_stretches(codes: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring suffixes of one text with ``window`` or more common words: ``(a, b, length)``.

    ``a`` and ``b`` are word positions, ``length`` their longest common prefix.
    """
    n = len(codes)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    ends = np.repeat(offsets[1:], np.diff(offsets))
    places = np.flatnonzero(np.arange(n) + window <= ends)
    if not len(places):
        return places, places, places
    ranks, counts = _pair_ranks(owner[places], codes[places].astype(np.int64))
    for i in range(1, window):  # windows of 2, 3, ... words; those that are unique already drop out
        again = counts[ranks] > 1
        places, ranks = places[again], ranks[again]
        ranks, counts = _pair_ranks(ranks, codes[places + i].astype(np.int64))
    again = counts[ranks] > 1 if len(ranks) else np.empty(0, bool)
    places, ranks = places[again], ranks[again]
    levels, size = [], window
    while True:
        table = -1 - np.arange(n)  # any other window of this size is unique
        table[places] = ranks
        levels.append((size, table))
        after = np.where(places + size < ends[places], table[np.minimum(places + size, n - 1)], -1 - n) if n else places
        following, counts = _pair_ranks(ranks, after)
        if not len(counts) or counts.max() == 1:
            break
        ranks, size = following, 2 * size
        # A suffix that became unique keeps a rank of its own, so the order stays complete.
    order = np.argsort(following, kind="stable")
    a, b = places[order[:-1]], places[order[1:]]
    same = levels[0][1][a] == levels[0][1][b]
    a, b = a[same], b[same]
    length = np.zeros(len(a), np.int64)
    for size, table in reversed(levels):
        while True:
            x, y = a + length, b + length
            fits = (x + size <= ends[a]) & (y + size <= ends[b])
            equal = fits & (table[np.minimum(x, n - 1)] == table[np.minimum(y, n - 1)])
            if not equal.any():
                break
            length[equal] += size
    for _ in range(window - 1):
        x, y = a + length, b + length
        fits = (x < ends[a]) & (y < ends[b])
        equal = fits & (codes[np.minimum(x, n - 1)] == codes[np.minimum(y, n - 1)])
        length[equal] += 1
    return a, b, length


def _covered(starts: np.ndarray, lengths: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in the union of the stretches."""
    change = np.zeros(offsets[-1] + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    inside = np.concatenate(([0], np.cumsum(np.cumsum(change[:-1]) > 0)))
    return inside[offsets[1:]] - inside[offsets[:-1]]


def _text_counts(text: bytes) -> tuple[int, int]:
    """Symbols, and lines with a word that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x.strip(_WHITE)]
    return len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines))


def measure(part: pa.RecordBatch, rules: RepetitionRules) -> pa.RecordBatch:
    texts = pc.fill_null(part.column("text"), "")
    codes, offsets, _ = word_codes(texts)
    a, b, length = repeated_stretches(codes, offsets, rules.window)
    both, twice = np.concatenate((a, b)), np.concatenate((length, length))
    n_words = np.diff(offsets)
    in_windows = _covered(both, twice, offsets)
    long = twice >= rules.min_repeat
    covered = _covered(both[long], twice[long], offsets)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, np.searchsorted(offsets, a, side="right") - 1, length)
    own = np.array([_text_counts(x.as_py()) for x in texts.cast(pa.binary())], np.int64).reshape(-1, 2)
    white = pc.count_substring_regex(texts, "[ \\x09-\\x0D]").to_numpy(zero_copy_only=False)
    failed = (n_words < rules.min_words) | (100 * in_windows > rules.max_window_percent * n_words)
    repeats = (100 * covered > rules.max_covered_percent * n_words) | (longest > rules.max_repeat)
    columns = {
        "doc_id": part.column("doc_id"),
        "n_words": n_words,
        "word_chars": pc.utf8_length(texts).to_numpy(zero_copy_only=False) - white,
        "n_symbols": own[:, 0],
        "n_dup_lines": own[:, 1],
        "n_repeat_words": in_windows,
        "base_failed": failed,
        "kept": ~(failed | repeats),
        "covered_words": covered,
        "longest_repeat": longest,
    }
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns.values()], list(columns))


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, covered_words long, longest_repeat long"
)


def _as_longs(batch: pa.RecordBatch) -> pa.RecordBatch:
    columns = [x.cast(pa.int64()) if pa.types.is_integer(x.type) else x for x in batch.columns]
    return pa.RecordBatch.from_arrays(columns, batch.schema.names)


def repetition_measures(docs: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text) with its measures and the verdict ``kept``.

    A null text has no words and fails. Repeated rows are judged one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _as_longs(measure(part, rules))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, " + MEASURES)


def keep_good_documents(docs: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns, in one pass over the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                judged = pa.RecordBatch.from_arrays([pa.nulls(len(part), pa.int64()), part.column("text")], ["doc_id", "text"])
                yield part.filter(measure(judged, rules).column("kept"))

    return docs.mapInArrow(run, docs.schema)
