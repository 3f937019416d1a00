"""Document similarity, hard negatives and conversation repair against plain versions.

All texts, vectors and chat turns here are made up for the tests.
"""

import hashlib
import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from setlens.llm import conversations, hamming, jaccard_join
from setlens.llm.conversations import cheapest_edits, repair_conversations
from setlens.llm.hard_negatives import hard_negatives
from setlens.llm.jaccard_join import jaccard_groups
from setlens.storage import stored

DOCS = "doc_id long, text string, component_id string"


def plain_groups(docs):
    sets = []
    for _, text, _ in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(docs)))
    for a, b in combinations(range(len(docs)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            label = [label[a] if x == label[b] else x for x in label]
    first = {x: min(d[0] for d, y in zip(docs, label) if y == x) for x in label}
    return sorted((d[0], len(s), first[x]) for d, s, x in zip(docs, sets, label))


def test_document_groups_match_all_pairs(spark, monkeypatch):
    rng = random.Random(5)
    monkeypatch.setattr(jaccard_join, "FEW", 4)  # so that small groups are families too
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    docs = [None, "", " \t\n", "One two", "one TWO", "one two three", "a b c d e", "A\nb c\td e", "É b c d e", "é b c d e"]
    passage = [word() for _ in range(60)]
    for _ in range(4):
        base = [word() for _ in range(rng.choice((12, 40, 150)))]
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = word()
            docs.append(" ".join(copy[: rng.choice((len(copy), len(copy) - 1))]))
    docs += [" ".join([*passage, *[word() for _ in range(80)]]) for _ in range(12)]
    docs += docs[20:23]
    rows = [(i, text, "another column") for i, text in enumerate(docs)]
    got = sorted(tuple(r) for r in jaccard_groups(spark.createDataFrame(rows, DOCS)).collect())
    assert got == plain_groups(rows)
    assert jaccard_groups(spark.createDataFrame([], DOCS)).collect() == []


def test_overlaps_and_spanning_links():
    rng = np.random.default_rng(3)
    left, right = ([np.unique(rng.integers(0, 60, 25)) for _ in range(n)] for n in (7, 9))
    shared = jaccard_join.overlaps(left, right)
    assert shared.tolist() == [[len(np.intersect1d(a, b)) for b in right] for a in left]
    links = list(jaccard_join.spanning_links(shared > 9))
    assert all(shared[a, b] > 9 for a, b in links)
    assert {a for a, _ in links} == set(np.flatnonzero((shared > 9).any(axis=1)).tolist())


def test_hard_negatives_match_full_scores(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(300, 16)).round(1)
    vectors[50:60] = vectors[0]  # ties
    rows = [(i, int(rng.integers(3)), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(400, None, [1.0] * 16), (401, 1, None), (402, 1, [float("nan")] * 16), (403, 1, [None] * 16), (None, 1, [1.0] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<double>").withColumn("score", F.lit("x"))
    found = hard_negatives(df, F.col("vec_id") % 20 == 0, positives=3, negatives=4)
    whole = np.floor(vectors * 256).astype(int)
    want = []
    for anchor in range(0, 300, 20):
        scores = whole @ whole[anchor]
        order = sorted(range(300), key=lambda i: (-scores[i], i))
        for p in [i for i in order if rows[i][1] == rows[anchor][1] and i != anchor][:3]:
            fits = [i for i in order if rows[i][1] != rows[anchor][1] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:4]
            want += [(anchor, p, n, i, scores[p], scores[i]) for n, i in enumerate(fits, 1)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)
    assert hard_negatives(df.limit(0), F.col("vec_id") % 20 == 0).collect() == []


NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_edits(letters):
    """The best of all edits, with empty messages put in anywhere."""
    best = {"": (0, "")}
    for letter in [*letters, None]:
        for _ in range(3):
            for state, (cost, audit) in list(best.items()):
                for role in set(NEXT[state]) - {"s"}:
                    best[role] = min(best.get(role, (999, "")), (cost + 5, audit + "I"))
        if letter is None:
            return min(best[x] for x in ("", "a") if x in best)
        fault, own = divmod(ord(letter) - 65, 4)
        new = {}
        for state, (cost, audit) in best.items():
            ways = [(state, 2, "D")]
            if fault in (0, 3):
                extra = 5 if fault == 3 else 0
                ways += [(x, extra, "K") for x in NEXT[state] if x == "sua-"[own]]
                ways += [(x, extra + 1, "R") for x in NEXT[state] if x != "s"]
            for after, more, edit in ways:
                new[after] = min(new.get(after, (999, "")), (cost + more, audit + edit))
        best = new


def test_cheapest_edits_match_every_way():
    kinds = "ABCDEMNOP"  # fine, blank and cut-off rows of each role
    for n in range(5):
        for letters in map("".join, product(kinds, repeat=n)):
            assert cheapest_edits(letters)[::-1] == plain_edits(letters), letters
    rng = random.Random(2)
    for _ in range(300):
        letters = "".join(rng.choices(kinds, k=rng.randrange(5, 40)))
        assert cheapest_edits(letters)[::-1] == plain_edits(letters)


@pytest.mark.parametrize("block_bits", [14, 2])
def test_long_conversations_are_solved_in_blocks(spark, monkeypatch, block_bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", block_bits)
    rng = random.Random(4)
    rows = [(1, i, rng.choice(("system", "user", "user", "assistant", "tool")), rng.choice(("Yes.", "No", " ", f"Text {i}."))) for i in range(60)]
    rows += [(2, None, "user", "Hello."), (2, 4, None, None), (2, 7, "assistant", "Hi!"), (2, 7, "assistant", "Hi!"), (None, 1, "user", "Alone.")]
    found = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = {r["conv_id"]: r for r in found.collect()}
    seen, letters = set(), ""
    for _, _, role, text in rows[:60]:
        fault = 1 if text == " " else 2 if (role, text) in seen else 0 if text[-1] == "." else 3
        seen.add((role, text))
        letters += chr(65 + 4 * fault + {"s": 0, "u": 1, "a": 2}.get(role[0], 3))
    assert (got[1]["cost"], got[1]["audit"]) == plain_edits(letters)
    assert (got[1]["blank"], got[1]["gaps"]) == (sum(r[3] == " " for r in rows[:60]), 0)
    assert tuple(got[2])[1:8] == (2, 1, 1, 0, 3, 4, "KDKD")
    assert got[2]["repaired_sha256"] == hashlib.sha256(b"user:Hello.\nassistant:Hi!").hexdigest()
    assert (got[None]["audit"], got[None]["repaired_sha256"]) == ("D", hashlib.sha256(b"").hexdigest())


def test_near_items_are_exact_in_crowded_buckets(spark):
    # made-up fingerprints: 300 that share their upper half and differ in many bits, and near ones of some of them
    rng = np.random.default_rng(5)
    prints = {int(x) for x in rng.integers(0, 1 << 32, 300)}
    prints |= {x ^ 0b10011 for x in sorted(prints)[:40]} | {sorted(prints)[50] ^ 1 << 60}
    prints = [x | 0x7ABC << 32 for x in sorted(prints)]
    want = {i for i, x in enumerate(prints) for y in prints if x != y and (x ^ y).bit_count() <= 3}
    items = spark.createDataFrame(list(enumerate(prints)), "id long, fp long")
    assert {r.id for r in hamming.near_items(items, 3).collect()} == want and len(want) < len(prints) / 2


def test_near_items_are_shuffled_once_and_found_without_python(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        items = stored(spark.createDataFrame([(1, 5), (2, 4)], "id long, fp long"))
        plan = hamming.near_items(items, 3)._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert "ReusedExchange" in plan and "Arrow" not in plan


def test_rare_shingles_are_stored_once(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(jaccard_join, "stored", lambda df, name="step": tables.append((name, dict(df.dtypes).values())) or stored(df, name))
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, text), (2, text), (3, text + " eleven"), (4, "other words")], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jaccard_groups(docs).collect()} == {1: 1, 2: 1, 3: 1, 4: 4}
    assert [name for name, kinds in tables if "array<bigint>" in kinds] == ["shingled", "whole-sets"]
