"""Parallelism for CPU-heavy row work.

A scan yields one task per file split or row group, so a single large row
group becomes a single task. Before per-row work that is expensive (hashing,
shingling), :func:`spread` redistributes rows round-robin when the input has
fewer partitions than the session can run at once. On a large input the scan
already has more partitions than cores and the plan is left unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df

