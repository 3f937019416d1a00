"""Exact histogram of encoded document lengths, and what it answers for any context limit.

Tasks count documents by their number of ids, so one row a length and task is
shuffled. Sums over all longer lengths then tell, for each length taken as a
context limit, how many documents reach it and how many ids are left when
documents are cut there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from setlens.llm.batches import slices
from setlens.llm.tokens import encoder
from setlens.storage import stored

_BLOCK = 1024


def _count_lengths(tokenizer: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, "text", 1 << 24):
                lengths, documents = np.unique(encode.encode(part.column("text"))[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(lengths), pa.array(documents)], ["length", "documents"])

    return count


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``length, documents`` for every encoded length that occurs. A null text has length 0."""
    counted = docs.select("text").mapInArrow(_count_lengths(tokenizer), "length long, documents long")
    return counted.groupBy("length").agg(F.sum("documents").alias("documents"))


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Adds, for each length as a limit, exact totals over all documents.

    ``documents_from``: documents at least that long. ``share_below``: the share
    of shorter documents, so the first length whose value exceeds q is the
    q-quantile's upper neighbour. ``tokens_from``: ids in documents at least that
    long. ``tokens_kept`` and ``tokens_cut``: ids left and lost when every
    document is cut to the limit.

    Sums run within blocks of lengths and over the blocks' totals, so no task
    needs all lengths. The histogram is stored first, so that documents are encoded once.
    """
    blocked = stored(histogram, "length-histogram").withColumn("_block", F.floor(F.col("length") / _BLOCK)).withColumn(
        "_tokens", F.col("length") * F.col("documents")
    )
    totals = blocked.groupBy("_block").agg(F.sum("documents").alias("_d"), F.sum("_tokens").alias("_t"))
    longer = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    later = totals.select(
        "_block",
        F.coalesce(F.sum("_d").over(longer), F.lit(0)).alias("_later_d"),
        F.coalesce(F.sum("_t").over(longer), F.lit(0)).alias("_later_t"),
        F.sum("_d").over(everything).alias("_all_d"),
        F.sum("_t").over(everything).alias("_all_t"),
    )
    within = Window.partitionBy("_block").orderBy(F.desc("length"))
    summed = blocked.join(later, "_block").select(
        "length",
        "documents",
        (F.sum("documents").over(within) + F.col("_later_d")).alias("documents_from"),
        (F.sum("_tokens").over(within) + F.col("_later_t")).alias("tokens_from"),
        "_all_d",
        "_all_t",
    )
    cut = F.col("tokens_from") - F.col("length") * F.col("documents_from")
    return summed.select(
        "length",
        "documents",
        "documents_from",
        ((F.col("_all_d") - F.col("documents_from")) / F.col("_all_d")).alias("share_below"),
        "tokens_from",
        (F.col("_all_t") - cut).alias("tokens_kept"),
        cut.alias("tokens_cut"),
    )


def totals_at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """``limit, documents_cut, tokens_kept`` for any context limits, also ones that no document has."""
    wanted = F.explode(F.array(*[F.lit(x).cast("long") for x in limits])).alias("limit")
    each = histogram.select("length", "documents", wanted)
    return each.groupBy("limit").agg(
        F.sum(F.when(F.col("length") > F.col("limit"), F.col("documents")).otherwise(0)).alias("documents_cut"),
        F.sum(F.least("length", "limit") * F.col("documents")).alias("tokens_kept"),
    )


def length_quantiles(summed: DataFrame, shares: list[float]) -> DataFrame:
    """``share, length``: the smallest length that at least that share of all documents does not exceed."""
    wanted = F.explode(F.array(*[F.lit(float(x)) for x in shares])).alias("share")
    everyone = F.col("documents_from") / (1 - F.col("share_below"))
    reached = F.col("share_below") + F.col("documents") / everyone
    enough = summed.select("length", reached.alias("_reached"), wanted).where(F.col("_reached") >= F.col("share") - 1e-12)
    return enough.groupBy("share").agg(F.min("length").alias("length"))
