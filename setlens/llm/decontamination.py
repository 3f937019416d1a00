"""Benchmark items that leaked into documents, also with other numbers, names or units.

Texts are reduced to templates: numbers, units after numbers, and capitalised
words become typed placeholders, the rest is lower-cased words. Not every capitalised
word is a name, and copies can differ in case, so texts are also read with these
words as plain ones.
A benchmark item and a document that share windows of template words share a
question or a re-parameterised copy of it. In a real copy, each name or number of
the item is replaced by the same value wherever it occurs; if not, the template
match is a coincidence. A document can hold several copies with other values, so
each place where the item may start is judged by itself.

An item too short for a window is found where its exact words stand in a row. All
windows of items and documents are hashed. The few texts that share one with an
item are then compared window by window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setlens.storage import new_run_dir, stored

WINDOW = 8
#: Items of fewer words are common phrases, not questions.
MIN_WORDS = 5
#: So many words more or fewer may stand before a part of a copy than in the item.
SHIFT = 8
#: No copy starts here.
ANYWHERE = -(1 << 31)
#: So large a share of an item's slot values with several values in a document is no copy.
MAX_MIXED = 0.2
#: Units that turn into a placeholder when they follow a number.
UNITS = (
    "mm|cm|km|m|ft|feet|inch|inches|yards|miles|mg|g|kg|lb|lbs|pounds|ounces|tons|ml|l|liters|litres|gallons"
    "|s|sec|seconds|min|minutes|h|hours|days|weeks|months|years|km/h|mph|percent|dollars|euros|cents|usd|eur|degrees"
)


def _words(text: Column) -> Column:
    """Words in order. Placeholders start with ``#`` and a letter for their type, then the value."""
    text = F.replace(text, F.lit("#"), F.lit(" "))
    text = F.regexp_replace(text, r"(?<![\p{L}\p{M}\p{N}#])(\p{Lu}\p{Ll}+)", "#a$1")
    text = F.regexp_replace(text, r"(?<![\p{L}\p{N}#])(\p{N}+)", "#n$1")
    text = F.regexp_replace(text, rf"(#n\p{{N}}*) ?((?i:{UNITS}))(?![\p{{L}}\p{{N}}/])", "$1 #u$2")
    plain = F.regexp_replace(F.lower(text), r"(?:(?!(?<=#ukm)/h)[^\p{L}\p{M}\p{N}#])+", " ")
    return F.split(F.trim(plain), " ")


def _readings(texts: DataFrame) -> DataFrame:
    """``texts`` with their ``words`` and, if there are names, once more with these as plain words."""
    plain = F.transform("words", lambda w: F.when(w.startswith("#a"), F.substring(w, 3, 1 << 30)).otherwise(w))
    return texts.withColumn("words", F.explode(F.array_distinct(F.array("words", plain))))


def _template(words: Column) -> Column:
    """``words`` with placeholders cut to their type."""
    return F.transform(words, lambda w: F.when(w.startswith("#"), F.substring(w, 1, 2)).otherwise(w))


def _starts(words: Column) -> Column:
    last = F.size(words) - WINDOW
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _windows(texts: DataFrame, key: str) -> DataFrame:
    """``key, place, template, slots``: every window of each text, with the values of its placeholders."""
    words = _readings(texts.select(key, _words(F.col("text")).alias("words")))
    words = words.withColumn("template_words", _template(F.col("words")))
    windows = F.transform(
        _starts(F.col("words")),
        lambda i: F.struct(
            i.alias("place"),
            F.xxhash64(F.slice("template_words", i + 1, WINDOW)).alias("template"),
            F.filter(F.slice("words", i + 1, WINDOW), lambda w: w.startswith("#")).alias("slots"),
        ),
    )
    return words.select(key, F.inline(windows))


def _word_hashes(words: Column) -> Column:
    """The hashes of the template's words and, if there are names, those with names as plain words."""
    typed = F.transform(_template(words), lambda w: F.xxhash64(w))
    plain = F.transform(words, lambda w: F.when(w.startswith("#a"), F.substring(w, 3, 1 << 30)).otherwise(w))
    return F.array_distinct(F.array(typed, F.transform(_template(plain), lambda w: F.xxhash64(w))))


def _window_hashes(texts: DataFrame, key: str) -> DataFrame:
    """``key, search``: a hash of every template window in both readings of ``texts`` (key, words)."""
    readings = F.flatten(F.transform(F.array("words"), _word_hashes))  # so that the words are split once
    windows = F.transform(
        readings, lambda own: F.transform(_starts(own), lambda at: F.xxhash64(*[F.get(own, at + i) for i in range(WINDOW)]))
    )
    return texts.select(key, F.explode(F.flatten(windows)).alias("search"))


def _text_key(text: str = "text") -> Column:
    return F.unhex(F.sha2(text, 256))


def _copies(matches: DataFrame) -> DataFrame:
    """``text_key, item, copy, place, pairs``: for each possible copy, one match of each window of the item.

    A copy is named by the place where it starts. Where words were put in or left
    out, the match nearest to the copy's own line-up counts. As larger parts can be
    moved apart, all matches of the text together are one more possible copy, ``ANYWHERE``.
    """
    starts = F.transform(F.sequence(F.lit(-SHIFT), F.lit(SHIFT)), lambda d: F.struct((F.col("start") + d).alias("copy"), F.abs(d).alias("off")))
    anywhere = F.array(F.struct(F.lit(ANYWHERE).alias("copy"), F.lit(0).alias("off")))
    each = matches.select("text_key", "item", "place", "start", "pairs", F.inline(F.concat(starts, anywhere)))
    nearest = F.min_by("pairs", F.struct("off", "start")).alias("pairs")
    return each.groupBy("text_key", "item", "copy", "place").agg(nearest)


def _short_copies(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``text_key, item_id, share`` for items without a window that stand word for word in a text."""
    words = F.split(F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+", " ")), " ")
    short = items.where(F.size(_words(F.col("text"))) < WINDOW).select("item.item_id", words.alias("words"))
    short = stored(short.where(F.size("words") >= MIN_WORDS), "short-items")
    sizes = [r.n for r in short.select(F.size("words").alias("n")).distinct().collect()]  # a few small numbers
    if not sizes:
        return short.select(F.lit(b"").alias("text_key"), "item_id", F.lit(1.0).alias("share"))
    texts = docs.where("text IS NOT NULL").select(_text_key().alias("text_key"), words.alias("words"))

    def copies(n: int) -> DataFrame:
        runs = F.transform(F.sequence(F.lit(1), F.size("words") - (n - 1)), lambda at: F.slice("words", at, n))
        return texts.where(F.size("words") >= n).select("text_key", F.explode(runs).alias("words")).join(short, "words")

    found = reduce(DataFrame.union, [copies(n) for n in sizes])
    return found.select("text_key", "item_id", F.lit(1.0).alias("share")).distinct()


def leaked_texts(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """``text_key, item_id, share`` for each distinct text of ``docs`` that holds an item of ``benchmark``.

    ``share`` is the share of the item's windows found in the text, ``min_share``
    the least that counts. ``text_key`` is the text's SHA-256. Items of five to seven
    words match only with their own names and numbers, shorter ones and null texts never.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "benchmark-windows")
    items = benchmark.where("text IS NOT NULL").select(F.struct("item_id", _text_key().alias("item_key")).alias("item"), "text").distinct()
    _windows(items, "item").write.parquet(path)  # its size on disk lets the planner decide how to join
    wanted = spark.read.parquet(path)

    searched = _window_hashes(docs.where("text IS NOT NULL").select(_text_key().alias("text_key"), _words(F.col("text")).alias("words")), "text_key")
    asked = stored(_window_hashes(items.select("item", _words(F.col("text")).alias("words")), "item").select("search").distinct())
    suspects = searched.join(asked, "search", "left_semi").select("text_key").distinct()

    path = new_run_dir(spark, "suspect-texts")
    suspects.write.parquet(path)
    texts = docs.select("text", _text_key().alias("text_key")).join(spark.read.parquet(path), "text_key", "left_semi")
    texts = texts.groupBy("text_key").agg(F.first("text").alias("text"))
    found = _windows(texts, "text_key").select("text_key", "template", F.col("slots").alias("own_slots"), F.col("place").alias("own_place"))
    start = (F.col("own_place") - F.col("place")).alias("start")
    matches = found.join(wanted, "template").select("text_key", "item", "place", start, F.arrays_zip("slots", "own_slots").alias("pairs"))

    totals = wanted.groupBy("item").agg(F.count_distinct("place").alias("windows"))
    share = F.col("found") / F.col("windows")
    enough = matches.groupBy("text_key", "item").agg(F.count_distinct("place").alias("found")).join(totals, "item")
    matches = matches.join(enough.where(share >= min_share).select("text_key", "item"), ["text_key", "item"], "left_semi")

    copy = ["text_key", "item", "copy"]
    placed = stored(_copies(matches), "leak-places")
    shares = placed.groupBy(copy).agg(F.count(F.lit(1)).alias("found")).join(totals, "item")
    values = placed.select(*copy, F.explode("pairs").alias("pair")).distinct()
    mixed = (
        values.groupBy(*copy, "pair.slots")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(copy)
        .agg(F.avg(F.when(F.col("n") > 1, 1.0).otherwise(0.0)).alias("mixed"))
    )
    long = (
        shares.join(mixed, copy, "left")
        .where((share >= min_share) & (F.coalesce("mixed", F.lit(0.0)) < MAX_MIXED))
        .groupBy("text_key", F.col("item.item_id").alias("item_id"))
        .agg(F.max(share).alias("share"))
    )
    return long.union(_short_copies(docs, items))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """``doc_id, item_id, share``: a row for each document row and benchmark item that it holds."""
    keyed = docs.where("text IS NOT NULL").select("doc_id", _text_key().alias("text_key"))
    return keyed.join(leaked_texts(docs, benchmark, min_share), "text_key").select("doc_id", "item_id", "share")


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no benchmark item."""
    leaked = leaked_texts(docs, benchmark, min_share).select("text_key").distinct()
    rows = docs.select(F.struct("*").alias("doc"), _text_key().alias("text_key"))  # so that no column names clash
    return rows.join(leaked, "text_key", "left_anti").select("doc.*")
