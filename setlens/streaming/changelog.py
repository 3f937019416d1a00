"""A keyed change log written by ``foreachBatch``.

Every micro-batch appends its changed rows into ``<path>/epoch=<batch id>``.
Readers keep, per key, the row of the newest epoch. A batch replayed after a
failure recomputes the same rows from the checkpointed state and appends them
to the same epoch, so a duplicate is identical to its original and the reader
still returns exactly one row per key; no file is ever deleted or overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from setlens.storage import path_exists


class Changelog:
    def __init__(self, path: str, keys: tuple[str, ...]):
        self.path = path.rstrip("/")
        self.keys = keys

    def append(self, batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("append").parquet(f"{self.path}/epoch={epoch_id}")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        self.append(batch, epoch_id)

    def rows(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Every logged row with its ``epoch``."""
        if not path_exists(spark, self.path):
            if schema is None:
                raise FileNotFoundError(self.path)
            return spark.createDataFrame([], StructType([*schema.fields, StructField("epoch", IntegerType())]))
        return spark.read.parquet(self.path)

    def latest(self, spark: SparkSession, schema: StructType | None = None, before_epoch: int | None = None) -> DataFrame:
        """One row per key: its values from the newest epoch, or from the newest before ``before_epoch``."""
        df = self.rows(spark, schema)
        if before_epoch is not None:
            df = df.where(F.col("epoch") < before_epoch)
        values = [c for c in df.columns if c not in self.keys and c != "epoch"]
        return (
            df.groupBy(*self.keys)
            .agg(F.max_by(F.struct(*values), "epoch").alias("_v"))
            .select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])
        )

    def distinct_rows(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """For append-only logs: every distinct logged row."""
        return self.rows(spark, schema).drop("epoch").distinct()
