"""Queries over user comments (``shouts``): lines, tokens, word counts, the
word-count job and near-duplicate detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlens.operators import text
from setlens.operators.near_duplicates import near_duplicate_groups
from setlens.plans.jobs import JobRun, report, save
from setlens.sinks import text as sink
from setlens.sources.tables import read_table
from setlens.storage import new_run_dir


def shouts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shouts")


def shout_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``shout_id, line_no, line``: bodies split at \\r\\n, \\n or \\r."""
    return text.lines(shouts(spark, folder), "shout_id", "body")


SHOUT_LINES_SQL = r"""SELECT shout_id, unnest(range(1, len(l) + 1))::BIGINT AS line_no, unnest(l) AS line FROM
 (SELECT shout_id, CASE WHEN body = '' THEN []::VARCHAR[]
   ELSE regexp_split_to_array(regexp_replace(body, '(\r\n|\n|\r)$', ''), '\r\n|\n|\r') END AS l FROM shouts)"""


def shout_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``shout_id, line_no, token_no, token``: lines split at single spaces."""
    return text.tokens(shout_lines(spark, folder), ("shout_id", "line_no"))


SHOUT_TOKENS_SQL = f"""SELECT shout_id, line_no, unnest(range(1, len(t) + 1))::BIGINT AS token_no, unnest(t) AS token FROM
 (SELECT shout_id, line_no, CASE WHEN line = '' THEN ['']
   WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
   ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS t FROM ({SHOUT_LINES_SQL}))"""


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``word, n`` over all comment bodies."""
    return text.text_word_counts(shouts(spark, folder), "body")


WORD_COUNTS_SQL = f"SELECT token AS word, count(*)::BIGINT AS n FROM ({SHOUT_TOKENS_SQL}) GROUP BY token"


def vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the number of distinct tokens."""
    return text.vocabulary_size(word_counts(spark, folder))


VOCABULARY_SIZE_SQL = f"SELECT count(*)::BIGINT AS n_words FROM ({WORD_COUNTS_SQL})"


def run_word_count_job(spark: SparkSession, texts: DataFrame, column: str, out: str) -> JobRun:
    """Word counts of a text column, written as ``(word,n)`` lines.

    The vocabulary size is logged, returned in ``notes`` and written to
    ``out/vocabulary_size`` as one line.
    """
    result = save(text.text_word_counts(texts, column), f"{out}/result")
    path = sink.write_lines(result, sink.count_line(F.col("word"), F.col("n")), f"{out}/text")
    vocab = text.vocabulary_size(result)
    vocab.select(F.col("n_words").cast("string")).write.text(f"{out}/vocabulary_size")
    n_words = spark.read.text(f"{out}/vocabulary_size").first()[0]
    report("word count job", vocabulary_size=n_words)
    return JobRun(out, result, {"text": path, "vocabulary_size": f"{out}/vocabulary_size"}, {"vocabulary_size": int(n_words)})


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_word_count_job(spark, shouts(spark, folder), "body", new_run_dir(spark, "word_count_job")).result


WORD_COUNT_JOB_SQL = WORD_COUNTS_SQL


def near_duplicate_shouts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of comment bodies that are exact or near copies of each other."""
    return near_duplicate_groups(shouts(spark, folder), "shout_id", "body")
