"""Text corpora as tables: lines, tokens, word counts and vocabulary size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlens.functions.text import space_tokens, text_lines


def lines(df: DataFrame, key: str, text: str) -> DataFrame:
    """``key, line_no, line``: one row per line of each text, numbered from 1."""
    return df.select(key, F.posexplode(text_lines(F.col(text))).alias("_pos", "line")).select(
        key, (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def tokens(line_rows: DataFrame, keys: tuple[str, ...], line: str = "line") -> DataFrame:
    """``keys..., token_no, token``: one row per space-separated token."""
    return line_rows.select(*keys, F.posexplode(space_tokens(F.col(line))).alias("_pos", "token")).select(
        *keys, (F.col("_pos") + 1).cast("bigint").alias("token_no"), "token"
    )


def line_tokens(line_rows: DataFrame, line: str = "line") -> DataFrame:
    """Only the tokens, for counting."""
    return line_rows.select(F.explode(space_tokens(F.col(line))).alias("token"))


def word_counts(token_rows: DataFrame, token: str = "token") -> DataFrame:
    """``word, n``: occurrences of each distinct token."""
    return token_rows.groupBy(F.col(token).alias("word")).agg(F.count(F.lit(1)).alias("n"))


def text_word_counts(df: DataFrame, text: str) -> DataFrame:
    """Word counts of a text column: split into lines, then tokens, then count."""
    toks = df.select(F.explode(text_lines(F.col(text))).alias("line")).select(
        F.explode(space_tokens(F.col("line"))).alias("token")
    )
    return word_counts(toks)


def vocabulary_size(counts: DataFrame) -> DataFrame:
    """One row: ``n_words``, the number of distinct tokens."""
    return counts.agg(F.count(F.lit(1)).alias("n_words"))
