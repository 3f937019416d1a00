"""From raw documents to packed training sequences, one stored table a stage.

Each stage takes ``(spark, docs, folder)`` and returns a table. All but the last
return the columns of ``documents``; ``folder`` holds the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from setlens.llm.decontamination import without_leaks
from setlens.llm.line_dedup import drop_repeated_lines
from setlens.llm.packing import pack_documents
from setlens.llm.queries import SIMHASH
from setlens.llm.repetition import keep_good_documents
from setlens.llm.simhash import one_of_each_group
from setlens.llm.tokens import default_tokenizer
from setlens.sources.tables import read_table
from setlens.storage import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are long enough and don't repeat themselves."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, each repeated line only where it first occurs."""
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_group(docs, **SIMHASH)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, read_table(spark, folder, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of lexical neighbours."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``. Each stage's table is stored and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
