"""Secrets in text versions, scanned once each with the help of a ledger.

The ledger is a Parquet table of content addresses: for each distinct text
(SHA-256) it holds the rule versions that have scanned it and the spans they
found. A scan looks only at pairs of text and rule version that the ledger
lacks, adds them, and joins the findings back to every document that holds the
text. A second run over old and new versions of a corpus thus scans new texts
only, and a changed rule runs alone.

Spans are ``[start, end)`` in code points. Everything runs as SQL expressions:
splitting a text at a pattern gives the stretches between matches, and the
lengths of stretches and matches add up to positions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setlens.storage import new_run_dir, path_exists


@dataclass(frozen=True)
class Rule:
    """A kind of secret: all leftmost non-overlapping matches of a pattern.

    Matches whose ``group`` has fewer than ``min_length`` characters are dropped.
    Raise ``version`` with any change, so that old texts are scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: Kinds in the order in which spans that start at the same place are listed.
RULES = (
    Rule("assign", "((?i:password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
_SPANS = "array<struct<start:int,end:int>>"
_LEDGER = f"blob binary, scans array<struct<rule:string,spans:{_SPANS}>>"


def _spans(text: Column, rule: Rule) -> Column:
    """The spans that ``rule`` finds in ``text``."""
    none = F.array().cast(_SPANS)
    sizes = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length)
    parts = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    steps = F.arrays_zip(gaps.alias("gap"), sizes.alias("size"), parts.alias("part"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(x["size"], F.lit(0))  # nothing follows the last gap
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        kept = F.when(x["part"] >= rule.min_length, F.concat(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), kept.alias("found"))

    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(text.rlike(rule.pattern), F.aggregate(steps, start, step, lambda state: state["found"])).otherwise(none)


def _address(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("blob"))


def scan_new_texts(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds what is new in ``docs`` (doc_id, text) to the table at ``ledger`` and returns the ledger.

    Copies of a text are dropped before the shuffle, so a text that fills a large
    part of the corpus costs one row a task.
    """
    spark = docs.sparkSession
    texts = _address(docs).groupBy("blob").agg(F.first("text").alias("text"))
    wanted = F.array(*[F.lit(rule.key) for rule in rules])
    if path_exists(spark, ledger):
        old = spark.read.schema(_LEDGER).parquet(ledger).select("blob", F.explode("scans.rule").alias("rule"))
        seen = old.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        texts = texts.join(seen, "blob", "left").withColumn("new", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))))
    else:
        texts = texts.withColumn("new", wanted)
    scans = [
        F.when(F.array_contains("new", rule.key), F.struct(F.lit(rule.key).alias("rule"), _spans(F.col("text"), rule).alias("spans")))
        for rule in rules
    ]
    unseen = texts.where(F.size("new") > 0)
    unseen.select("blob", F.array_compact(F.array(*scans)).alias("scans")).write.mode("append").parquet(ledger)
    return spark.read.schema(_LEDGER).parquet(ledger)


def find_secrets(docs: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs`` (doc_id, text).

    ``spans`` is an array of ``(start, place, kind, end)`` in text order, where
    ``place`` is the kind's place in ``rules``. Texts that ``ledger`` knows are not
    scanned again; without one, a new ledger is started in the session's shared
    folder. A null text counts as empty, and repeated rows keep their own row.
    """
    ledger = ledger or new_run_dir(docs.sparkSession, "secret-ledger")
    scans = scan_new_texts(docs, ledger, rules).select("blob", F.explode("scans").alias("scan")).where(F.size("scan.spans") > 0)
    kinds = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.key, i)])
    names = F.array(*[F.lit(r.kind) for r in rules])
    found = (
        scans.where(F.col("scan.rule").isin([r.key for r in rules]))
        .select("blob", kinds[F.col("scan.rule")].alias("place"), F.explode("scan.spans").alias("span"))
        .select("blob", F.struct("span.start", "place", names[F.col("place")].alias("kind"), "span.end").alias("span"))
        .groupBy("blob")
        .agg(F.array_sort(F.collect_set("span")).alias("spans"))
    )
    none = F.array().cast("array<struct<start:int,place:int,kind:string,end:int>>")
    return _address(docs).select("doc_id", "blob").join(found, "blob", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))
