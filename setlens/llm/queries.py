"""Corpus jobs over a folder of tables, one ``(spark, folder)`` function each.

They read ``documents`` (doc_id, text, ...), ``pages`` (page_id, url, html) and
``benchmark`` (item_id, text). Token jobs use the byte-level BPE file in the folder
that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setlens.llm.decontamination import contaminated_documents
from setlens.llm.jaccard_join import jaccard_groups
from setlens.llm.length_histogram import length_histogram, with_suffix_sums
from setlens.llm.line_dedup import repeated_lines
from setlens.llm.main_text import main_texts
from setlens.llm.packing import pack_documents
from setlens.llm.passages import shared_passages
from setlens.llm.repetition import repetition_measures
from setlens.llm.secrets import RULES, find_secrets
from setlens.llm.simhash import simhash_groups
from setlens.llm.token_files import token_file_round_trip
from setlens.llm.tokens import default_tokenizer
from setlens.sources.tables import read_table

#: Near copies share three-word shingles and differ in at most three fingerprint bits.
SIMHASH = {"shingle_words": 3, "max_bits": 3}


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_texts(read_table(spark, folder, "pages"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint in hexadecimal and its group of near copies."""
    groups = simhash_groups(read_table(spark, folder, "documents"), **SIMHASH)
    digits = F.lpad(F.lower(F.hex("fp")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def passages_in_several_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages of 50 words or more that other documents hold too."""
    return shared_passages(read_table(spark, folder, "documents"))


def lines_in_several_places(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that has an equal or similar one, its group, and whether it stays."""
    return repeated_lines(read_table(spark, folder, "documents"))


def _spans_of_kind(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's secrets: counts by kind, all spans, and a digest of the spans."""
    found = find_secrets(read_table(spark, folder, "documents"))
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [_spans_of_kind(rule.kind).alias(f"n_{rule.kind}") for rule in RULES]
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))


def document_length_totals(spark: SparkSession, folder: str) -> DataFrame:
    """For every encoded length as a context limit: documents that reach it, ids kept and ids cut."""
    return with_suffix_sums(length_histogram(read_table(spark, folder, "documents"), default_tokenizer()))


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Size and repetition measures of every document, and whether it is good enough to keep."""
    return repetition_measures(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences with their lexical neighbours."""
    return pack_documents(read_table(spark, folder, "documents"), default_tokenizer())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token-id files and lists the documents as read back from the files."""
    return token_file_round_trip(read_table(spark, folder, "documents"), default_tokenizer())


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents connected by links of at least 80 % common five-word shingles."""
    return jaccard_groups(read_table(spark, folder, "documents"))
