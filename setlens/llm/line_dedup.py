"""Fuzzy line deduplication over a corpus: one occurrence of each group of similar lines stays.

Lines are normalised (lower case, letters and digits only), and distinct ones get
a 64-bit SimHash of their words. Two lines are linked if their fingerprints differ
in at most three bits and their edit similarity is high enough. Connected lines form
a group.

The texts are read once. What is stored of a line is its place, two hashes and two
bytes a word, and only lines with a near fingerprint are compared further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from setlens.llm.batches import slices, word_codes
from setlens.llm.hamming import linked_groups, near_members
from setlens.llm.joins import sized
from setlens.storage import stored

MAX_BITS = 3


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of :func:`_lines` for batches of ``row, doc_id, text`` with normalised texts."""
    for batch in batches:
        for some in slices(batch, "text"):
            split = pc.split_pattern(some.column("text"), "\n")
            lines, of = pc.utf8_trim(split.flatten(), " "), pc.list_parent_indices(split).to_numpy()
            line_no = np.arange(len(lines)) - (split.offsets.to_numpy() - split.offsets[0].as_py())[of]
            real = pc.greater(pc.binary_length(lines), 0)
            lines, of, line_no = lines.filter(real), of[real], line_no[real]
            if len(lines):
                ids = np.fromiter((xxhash.xxh64_intdigest(x, 42) for x in lines.cast(pa.binary()).to_pylist()), np.uint64, len(lines))
                prints, letters = _prints_and_letters(lines)
                places = [some.column(c).take(pa.array(of)) for c in ("row", "doc_id")]
                columns = [*places, pa.array(line_no, pa.int32()), pa.array(ids.view(np.int64)), pa.array(prints.view(np.int64)), letters]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "line_no", "id", "fp", "letters"])


def _prints_and_letters(lines: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each line's fingerprint and its words as letters.

    A fingerprint bit is set if more than half of the words' hashes have it. Two bits are counted at once in the
    halves of a sum. One of 40,000 letters (UTF-16) stands for each word, so that edits of them are edits of words.
    """
    codes, offsets, words = word_codes(lines)
    known = np.fromiter((xxhash.xxh64_intdigest(x, 42) for x in words.cast(pa.binary()).to_pylist()), np.uint64, len(words))
    hashes, starts, counts = known[codes], offsets[:-1], np.diff(offsets)
    prints = np.zeros(len(lines), np.uint64)
    low = np.uint64(0xFFFFFFFF)
    for bit in map(np.uint64, range(32)):
        sums = np.add.reduceat(hashes >> bit & np.uint64(1 << 32 | 1), starts)
        prints |= (2 * (sums & low) > counts).astype(np.uint64) << bit
        prints |= (2 * (sums >> np.uint64(32)) > counts).astype(np.uint64) << bit + np.uint64(32)
    letters = (known.view(np.int64) % 40_000 + 0x1000).astype(">u2")[codes]
    return prints, pa.Array.from_buffers(pa.binary(), len(lines), [None, pa.py_buffer((2 * offsets).astype(np.int32)), pa.py_buffer(letters)])


def _lines(docs: DataFrame) -> DataFrame:
    """``row, doc_id, line_no, id, fp, letters`` of every line that has a letter or digit; lines count from 0."""
    # A single space between words is right already, so it is no match.
    other = r"[^\p{L}\p{M}\p{N}\n]"
    clean = F.regexp_replace(F.lower("text"), rf" {other}+|[^\p{{L}}\p{{M}}\p{{N}}\n ]{other}*", " ")
    rows = docs.where("text IS NOT NULL").select(_row_key().alias("row"), F.col("doc_id").cast("long"), clean.alias("text"))
    return rows.mapInArrow(_read_lines, "row long, doc_id long, line_no int, id long, fp long, letters binary")


def repeated_lines(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """``row, doc_id, line_no, group_id, kept`` for every line that has an equal or similar one.

    ``row`` identifies a row of ``docs`` (doc_id, text) by its id and text, so rows
    that repeat both count as one. ``group_id`` names the group of similar lines.
    ``kept`` is true for the group's first occurrence by document id (null first),
    row and line. The edit similarity of normalised lines is one minus the number of
    edited words over the longer line's words. Null texts have no lines; lines without a
    letter or digit are never repeated lines.
    """
    lines = stored(_lines(docs), "lines")
    size = F.octet_length("letters") / 2
    prints = stored(
        lines.groupBy("id").agg(F.max("fp").alias("fp"), F.max(size.cast("int")).alias("size"), F.count(F.lit(1)).alias("n")), "line-prints"
    )
    least = 0.999 * min_similarity  # a little less than needed, for rounding
    near = stored(near_members(prints.select("id", "fp", "size"), MAX_BITS, least), "near-lines")
    texts = lines.select("id", "letters").join(sized(stored(near.select("id").distinct())), "id", "left_semi")
    texts = texts.groupBy("id").agg(F.first("letters").alias("letters"))
    texts = stored(texts.select("id", F.decode("letters", "UTF-16BE").alias("letters")))

    def similar(pairs: DataFrame) -> DataFrame:
        left, right = (texts.select(F.col("id").alias(x), F.col("letters").alias(f"letters_{x}")) for x in "ab")
        most = F.floor((1 - min_similarity) * F.greatest(F.length("letters_a"), F.length("letters_b"))).cast("int")
        edits = F.expr("levenshtein(letters_a, letters_b, most)")  # -1 if there are more
        return stored(pairs.join(left, "a").join(right, "b").withColumn("most", most).where(edits >= 0).select("a", "b"))

    first = F.min(F.struct("id", "fp")).over(Window.partitionBy("key"))
    crowded = near.withColumn("first", first).select("*", F.col("first.id").alias("first_id"), F.col("first.fp").alias("first_fp"))
    groups = linked_groups(stored(crowded.drop("first")), MAX_BITS, similar, least).select("id", F.col("component").alias("group_id"))
    repeated = prints.where("n > 1").select("id").join(groups, "id", "full").select("id", F.coalesce("group_id", "id").alias("group_id"))
    place = F.struct("doc_id", "row", "line_no")
    members = stored(lines.join(sized(stored(repeated)), "id").select("row", "doc_id", "line_no", "group_id"))
    keepers = members.groupBy("group_id").agg(F.min(place).alias("keeper"))
    return members.join(keepers, "group_id").select("row", "doc_id", "line_no", "group_id", place.eqNullSafe(F.col("keeper")).alias("kept"))


def _without(numbers: str, lines: Column) -> Column:
    """``lines`` but for those with the given numbers, cut out in one pass over the stretches between them."""
    starts = F.concat(F.array(F.lit(-1)), F.array_sort(numbers))
    ends = F.concat(F.array_sort(numbers), F.array(F.size(lines)))
    stretches = F.transform(  # the array of one makes the lines a variable, so the text is split once
        F.array(lines), lambda own: F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(own, a + 2, b - a - 1)))
    )
    return F.get(stretches, 0)


def drop_repeated_lines(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """``docs`` with the same rows and columns, each text without the repeated lines that are not kept.

    ``n_chars``, if there is one, becomes the new length of the texts that change.
    """
    gone = repeated_lines(docs, min_similarity).where("NOT kept")
    gone = stored(gone.groupBy("row").agg(F.collect_set("line_no").alias("gone")), "dropped-lines")
    rows = docs.select(F.struct("*").alias("doc"), _row_key().alias("row"))  # so that no column names clash
    joined = rows.join(sized(gone, 10_000), "row", "left")
    left = F.array_join(_without("gone", F.split("doc.text", "\n")), "\n")
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(left)
    columns = {"text": text.alias("text")}
    if "n_chars" in docs.columns:
        length = F.when(F.col("gone").isNull(), F.col("doc.n_chars")).otherwise(F.length(left))
        columns["n_chars"] = length.cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return joined.select(*[columns.get(c, F.col("doc")[c].alias(c)) for c in docs.columns])
