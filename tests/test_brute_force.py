"""Queries without a DuckDB statement, checked against direct computations."""

import itertools
import re

import xxhash

from setlens.operators.near_duplicates import MIN_SIMILARITY, SHINGLE_WORDS
from setlens.plans import comments, exports, listening
from tests.test_text import java_double


def signed(v: int) -> int:
    return v - 2**64 if v >= 2**63 else v


def spark_xxhash64_long_then_text(seed_value: int, text: str) -> int:
    """Spark's ``xxhash64(long, string)``: the long, then the text, seed 42."""
    h = xxhash.xxh64(seed_value.to_bytes(8, "little", signed=True), seed=42).intdigest()
    return signed(xxhash.xxh64(text.encode("utf-8"), seed=h).intdigest())


def test_wide_signatures_match_direct_hashing(spark, sf0001):
    got = {r["artist_name"]: list(r["signature"]) for r in listening.artist_signatures_wide(spark, sf0001).collect()}
    members = {}
    for r in listening.plays(spark, sf0001).collect():
        if r["artist_name"] is not None and r["user_id"] is not None:
            members.setdefault(r["artist_name"], set()).add(r["user_id"])
    n = listening.WIDE_SLOTS
    want = {
        a: [min(spark_xxhash64_long_then_text(i, u) for u in us) for i in range(n)] for a, us in members.items()
    }
    assert got == want


def test_distance_export_round_trips(spark, sf001):
    lines = [r["line"] for r in exports.export_distances_text(spark, sf001).collect()]
    want = {r["artist_name"]: r["distance"] for r in listening.similar_artists_exact(spark, sf001).collect()}
    got = {}
    for line in lines:
        assert line.startswith("(") and line.endswith(")")
        name, text = line[1:-1].rsplit(",", 1)
        got[name] = text
    assert set(got) == set(want)
    for name, d in want.items():
        assert got[name] == java_double(d) and float(got[name]) == d


def normal(text: str) -> str:
    t = re.sub(r"[^\w\s]+|_+", " ", text.lower())
    return " ".join(t.split())


def shingle_set(text: str) -> set:
    w = text.split(" ")
    if len(w) <= SHINGLE_WORDS:
        return {" ".join(w)}
    return {" ".join(w[i : i + SHINGLE_WORDS]) for i in range(len(w) - SHINGLE_WORDS + 1)}


def test_near_duplicates_against_all_pairs(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/shouts.parquet").select("shout_id", "body").collect()
    found = {r["shout_id"]: r["group_id"] for r in comments.near_duplicate_shouts(spark, sf0001).collect()}
    texts = {r["shout_id"]: normal(r["body"]) for r in rows if normal(r["body"])}
    parent = {k: k for k in texts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    sh = {k: shingle_set(v) for k, v in texts.items()}
    for a, b in itertools.combinations(sorted(texts), 2):
        if texts[a] == texts[b] or len(sh[a] & sh[b]) >= MIN_SIMILARITY * len(sh[a] | sh[b]):
            parent[find(a)] = find(b)
    groups = {}
    for k in texts:
        groups.setdefault(find(k), set()).add(k)
    true_members = {k: g for g in groups.values() if len(g) > 1 for k in g}
    for k, gid in found.items():
        assert k in true_members and gid in true_members[k]
    assert len(found) >= 0.9 * len(true_members)
