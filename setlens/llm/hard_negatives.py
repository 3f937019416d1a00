"""Hard negatives: vectors of another label that lie near an anchor, but not too near.

Scores are inner products. For most rows a bound is enough: each vector stores the mean and
the deviation of its segments. Two segments' inner product is the product of their means, times
their length, plus or minus the product of their deviations at most. One segment for the whole
vector gives a rough bound, four and then sixteen segments finer ones. Only rows that may still
be among the best of an anchor are scored exactly.

Anchors are a stated part of the rows. They meet all rows in passes over the table: each pass
sends a bounded number of anchors to all tasks, and a task returns the best rows it has seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from setlens.storage import stored

SEGMENTS = (1, 4, 16)
#: Anchors of a pass, on average.
ANCHORS = 8192
SUMMARIZED = "vec_id long, label long, vector array<double>, means array<double>, deviations array<double>"


def segment_summaries(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means (times the root of the segment's length) and deviations of all segments, for each row of ``vectors``."""
    means, deviations = [], []
    for n in SEGMENTS:
        for part in np.array_split(vectors, n, axis=1):
            mean = part.mean(axis=1) if part.shape[1] else np.zeros(len(vectors))
            means.append(mean * np.sqrt(part.shape[1]))
            deviations.append(np.sqrt(((part - mean[:, None]) ** 2).sum(axis=1)))
    return np.stack(means, axis=1), np.stack(deviations, axis=1)


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            found = [_lists(x) for x in segment_summaries(_matrix(batch.column("vector")))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], ["vec_id", "label", "vector", "means", "deviations"])


class Best:
    """The ``k`` best scores from ``low`` to ``high`` seen so far; ties go to the smaller id."""

    def __init__(self, k: int, low: float = -np.inf, high: float = np.inf):
        self.k, self.low, self.high = k, low, high
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)

    def possible(self, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        """Which rows may be among the best, by bounds of their scores."""
        least = self.scores[-1] if len(self.scores) == self.k else -np.inf
        sure = lower[(lower >= self.low) & (upper <= self.high)]
        if len(sure) >= self.k:
            least = max(least, np.partition(sure, len(sure) - self.k)[len(sure) - self.k])
        return (upper >= max(self.low, least)) & (lower <= self.high)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.low) & (scores <= self.high)
        scores, ids = np.concatenate((self.scores, scores[fits])), np.concatenate((self.ids, ids[fits]))
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]


def _score(anchor: dict, wanted: list[Best], rows: np.ndarray, table: dict) -> None:
    """Adds the best of the given rows, after dropping those whose bounds rule them out."""
    at = 0
    for n in SEGMENTS:
        own = slice(at, at + n)
        near = table["means"][rows, own] @ anchor["means"][own]
        apart = table["deviations"][rows, own] @ anchor["deviations"][own] + 0.5  # scores are whole, so rounding can't matter
        rows = rows[np.any([best.possible(near - apart, near + apart) for best in wanted], axis=0)]
        at += n
    scores = table["vector"][rows] @ anchor["vector"]
    for best in wanted:
        best.add(scores, table["vec_id"][rows])


def _search(anchors, same_label: bool, k: int):
    """``anchor_id, place, other_id, score``: a task's best rows for each range ``place`` of each anchor."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = anchors.value
        wanted = [[Best(k, *limits) for limits in query["ranges"]] for query in queries]
        for batch in batches:
            table = {c: _matrix(batch.column(c)) for c in ("vector", "means", "deviations")}
            table |= {c: batch.column(c).to_numpy() for c in ("vec_id", "label")}
            for query, bests in zip(queries, wanted):
                fits = (table["label"] == query["label"]) == same_label
                rows = np.flatnonzero(fits & (table["vec_id"] != query["vec_id"]))
                if len(rows):
                    _score(query, bests, rows, table)
        found = [
            (query["vec_id"], place, int(other), int(score))
            for query, bests in zip(queries, wanted)
            for place, best in enumerate(bests)
            for other, score in zip(best.ids, best.scores)
        ]
        columns = zip(*found) if found else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "place", "other_id", "score"])

    return search


def _best_rows(table: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``anchor_id, place, other_id, score, rank`` of the ``k`` best rows for each range of each anchor."""
    spark = table.sparkSession
    passes = max(1, -(-anchors.count() // ANCHORS))
    found = []
    for number in range(passes):
        some = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).toArrow().to_pylist()
        for query in some:
            query |= {c: np.array(query[c]) for c in ("vector", "means", "deviations")}
        search = _search(spark.sparkContext.broadcast(some), same_label, k)
        found.append(stored(table.mapInArrow(search, "anchor_id long, place long, other_id long, score long"), "best-rows"))
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "other_id")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _usable(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows that take part, with whole components, all of the longest one's length."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"))
    rows = rows.dropna().where(finite)
    longest = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    whole = F.transform("vector", lambda x: F.floor(scale * x).cast("double"))
    return rows.select("vec_id", "label", F.concat(whole, F.array_repeat(F.lit(0.0), F.lit(max(1, longest)) - F.size("vector"))).alias("vector"))


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """Hard negatives of each anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, vector``, and ``is_anchor`` is a condition on ``vec_id``. A
    component x counts as floor(``scale`` * x), below 2^23 in size, and a score is an inner product.
    An anchor's positives are the best ``positives`` other rows of its label. The negatives of a
    positive are the best ``negatives`` rows of other labels whose score is ``low`` to ``high``
    percent of the positive's. Ties go to the smaller id.

    Rows with a null id or label, or with a null, infinite or undefined component take no part.
    Shorter vectors are filled up with zeros. Repeated rows count one by one, but rows with the
    anchor's own id are never its partners, and an id makes one anchor, the one with the smallest
    label and vector.
    """
    table = stored(_usable(vectors, scale).mapInArrow(_summarize, SUMMARIZED), "vector-summaries")
    own = F.struct("label", "vector", "means", "deviations")
    anchors = stored(table.where(is_anchor).groupBy("vec_id").agg(F.min(own).alias("own")).select("vec_id", "own.*"), "anchors")
    every = F.array(F.array(F.lit(float("-inf")), F.lit(float("inf"))))
    partners = stored(_best_rows(table, anchors.withColumn("ranges", every), True, positives), "positives")

    least, most = F.ceil(F.col("score") * low / 100), F.floor(F.col("score") * high / 100)
    ranges = F.array_sort(F.collect_list(F.struct("rank", F.array(least.cast("double"), most.cast("double")).alias("limits"))))
    asked = partners.groupBy(F.col("anchor_id").alias("vec_id")).agg(ranges["limits"].alias("ranges"))
    found = _best_rows(table, anchors.join(asked, "vec_id"), False, negatives)
    of = partners.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(of, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("other_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
