"""Exact and estimated distances, thresholds, pairs, neighbours and LSH search."""

import itertools
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from setlens.operators import sets, similarity
from setlens.operators.minhash import minhash_signatures
from setlens.plans import listening
from tests.test_hashing import golden_edges


def edges_of(spark, mapping):
    return spark.createDataFrame([(k, m) for k, ms in mapping.items() for m in ms], "item string, member string")


def test_golden_distances(spark):
    edges = golden_edges(spark)
    exact = {r["item"]: r["distance"] for r in sets.jaccard_to_target(edges, "item", "member", "Mark Knopfler").collect()}
    sigs = minhash_signatures(edges, "item", "member")
    est = {r["item"]: r["distance"] for r in similarity.signature_distance_to_target(sigs, "item", "Mark Knopfler").collect()}
    assert exact == {
        "Mark Knopfler": 0.0,
        "Mark Knopfler & Eric Clapton": 1.0,
        "Mark Knopfler & Chet Atkins": 1.0,
        "Mark Knopfler & Emmylou Harris": 0.9411764705882353,
    }
    assert est == {
        "Mark Knopfler": 0.0,
        "Mark Knopfler & Eric Clapton": 1.0,
        "Mark Knopfler & Chet Atkins": 1.0,
        "Mark Knopfler & Emmylou Harris": 0.9,
    }


def test_exact_limit_is_strict_and_arithmetic_order(spark):
    common = [f"c{i}" for i in range(3)]
    mapping = {
        "T": common + [f"t{i}" for i in range(17)],
        "at_limit": common,
        "ratio_9_47": [f"t{i}" for i in range(9)] + [f"z{i}" for i in range(27)],
    }
    got = {r["item"]: r["distance"] for r in sets.jaccard_to_target(edges_of(spark, mapping), "item", "member", "T").collect()}
    assert got["at_limit"] == 0.85
    assert got["ratio_9_47"] == 0.8085106382978724
    kept = {r["item"] for r in sets.within_distance(sets.jaccard_to_target(edges_of(spark, mapping), "item", "member", "T"), 0.85).collect()}
    assert kept == {"T", "ratio_9_47"}


def test_minhash_limit_needs_eight_slots(spark):
    t = list(range(20))
    sigs = spark.createDataFrame(
        [("T", t), ("seven", t[:7] + [-1] * 13), ("eight", t[:8] + [-1] * 12)], "item string, signature array<bigint>"
    )
    d = {r["item"]: r["distance"] for r in similarity.signature_distance_to_target(sigs, "item", "T").collect()}
    assert d == {"T": 0.0, "seven": 0.65, "eight": 0.6}
    kept = {r["item"] for r in sets.within_distance(similarity.signature_distance_to_target(sigs, "item", "T"), 0.65).collect()}
    assert kept == {"T", "eight"}


def test_unknown_target_fails_clearly(spark):
    edges = golden_edges(spark)
    with pytest.raises(sets.TargetNotFound):
        sets.jaccard_to_target(edges, "item", "member", "Nobody")
    with pytest.raises(sets.TargetNotFound):
        similarity.signature_distance_to_target(minhash_signatures(edges, "item", "member"), "item", "Nobody")


@settings(max_examples=10, deadline=None)
@given(st.dictionaries(st.sampled_from("abcdef"), st.sets(st.integers(0, 12), min_size=1), min_size=2))
def test_exact_search_equals_set_overlap(spark, mapping):
    mapping = {k: [f"u{m}" for m in v] for k, v in mapping.items()}
    target = sorted(mapping)[0]
    edges = edges_of(spark, mapping)
    got = {r["item"]: (r["n_common"], r["n_union"], r["distance"]) for r in sets.overlap_to_target(edges, "item", "member", target).collect()}
    pairs = spark.createDataFrame([(k, sorted(v), sorted(mapping[target])) for k, v in mapping.items()], "item string, a array<string>, b array<string>")
    want = {r["item"]: (r["n_common"], r["n_union"], r["distance"]) for r in sets.set_overlap(pairs, "a", "b").collect()}
    assert got == want
    for _, _, d in got.values():
        assert 0.0 <= d <= 1.0


def brute_pairs(mapping, fraction, min_members=1):
    users = {m for v in mapping.values() for m in v}
    q = {k: set(v) for k, v in mapping.items() if len(set(v)) * 1_000_000 >= round(fraction * 1_000_000) * len(users) and len(set(v)) >= min_members}
    out = {}
    for a, b in itertools.combinations(sorted(q), 2):
        c = len(q[a] & q[b])
        u = len(q[a] | q[b])
        out[(a, b)] = (c, u, 1 - c / u)
    return out


MAPPING = {
    "A": ["u1", "u2", "u3", "u4"],
    "B": ["u1", "u2", "u3"],
    "C": ["u5", "u6"],
    "D": ["u1", "u5", "u7", "u8", "u9"],
    "E": ["u10"],
}


def test_head_pairs_match_brute_force(spark):
    edges = edges_of(spark, MAPPING)
    got = {(r["artist_a"], r["artist_b"]): (r["n_common"], r["n_union"], r["distance"]) for r in similarity.head_pair_overlaps(edges, "item", "member", 0.2).collect()}
    assert got == brute_pairs(MAPPING, 0.2)
    assert ("A", "C") in got and got[("A", "C")][2] == 1.0


def test_top_neighbors_match_brute_force(spark):
    edges = edges_of(spark, MAPPING)
    got = {(r["item"], r["rank"]): (r["neighbor"], r["distance"]) for r in similarity.top_neighbors(edges, "item", "member", 0.2, k=2).collect()}
    sets_ = {k: set(v) for k, v in MAPPING.items()}
    want = {}
    for s in sorted(sets_):
        if len(sets_[s]) * 5 < 10:
            continue
        cands = sorted(
            ((1 - len(sets_[s] & sets_[o]) / len(sets_[s] | sets_[o]), o) for o in sets_ if o != s and sets_[s] & sets_[o])
        )[:2]
        for rank, (d, o) in enumerate(cands, 1):
            want[(s, rank)] = (o, d)
    assert got == want


def test_top_neighbors_with_many_rare_items(spark):
    draw = random.Random(3)
    sets_ = {f"i{i}": {f"m{int(60 * draw.random() ** 2)}" for _ in range(draw.choice([1, 2, 4, 8, 40]))} for i in range(80)}
    rows = [(i, m) for i, ms in sets_.items() for m in sorted(ms)]
    edges = spark.createDataFrame(rows + rows[::3] + [("i1", None), (None, "m1"), ("nobody", None)], "item string, member string")
    n_members = len(set().union(*sets_.values()))
    want = set()
    for s in (s for s in sets_ if len(sets_[s]) * 5 >= n_members):
        near = sorted((1 - len(sets_[s] & sets_[o]) / len(sets_[s] | sets_[o]), o) for o in sets_ if o != s and sets_[s] & sets_[o])
        want |= {(s, rank, o, d) for rank, (d, o) in enumerate(near[:4], 1)}
    assert {tuple(r) for r in similarity.top_neighbors(edges, "item", "member", 0.2, k=4).collect()} == want


def test_a_rare_neighbor_as_near_as_the_last_popular_one_wins_by_name(spark):
    ten = [f"m{i}" for i in range(10)]
    edges = edges_of(spark, {"P": ten, "Z": ten + [f"z{i}" for i in range(10)], "A": ten[:5], "B": ten[:4]})
    got = {r["item"]: (r["neighbor"], r["distance"]) for r in similarity.top_neighbors(edges, "item", "member", 0.3, k=1).collect()}
    assert got == {"P": ("A", 0.5), "Z": ("P", 0.5)}


def test_rare_items_out_of_reach_are_dropped_before_counting(spark):
    found = similarity.top_neighbors(edges_of(spark, MAPPING), "item", "member", 0.2, k=2)
    joins = [x for x in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in x]
    assert any("_reach" in x and "_m#" in x for x in joins)


def test_all_pairs_search_recall_and_precision(spark, sf001):
    plays = listening.plays(spark, sf001)
    found = {(r["artist_a"], r["artist_b"]): r["distance"] for r in listening.all_pairs_similar_artists(spark, sf001).collect()}
    sets_ = {}
    for r in plays.where(F.col("user_id").isNotNull()).distinct().collect():
        sets_.setdefault(r["artist_name"], set()).add(r["user_id"])
    n_users = len({u for v in sets_.values() for u in v})
    q = {k: v for k, v in sets_.items() if len(v) >= 2 and len(v) * 100 >= n_users}
    truth = {}
    for a, b in itertools.combinations(sorted(q), 2):
        d = 1 - len(q[a] & q[b]) / len(q[a] | q[b])
        if d < 0.5:
            truth[(a, b)] = d
    assert truth, "the test data should hold close pairs"
    for pair, d in found.items():
        assert pair in truth and truth[pair] == d
    assert len(found) >= 0.95 * len(truth)
    assert all(p in found for p, d in truth.items() if d < 0.3)


def test_wide_family_accuracy(spark, sf001):
    exact = {r["artist_name"]: r["distance"] for r in listening.jaccard_to_target(spark, sf001).collect()}
    est = {r["artist_name"]: r["distance"] for r in listening.similar_artists_wide(spark, sf001).collect()}
    assert set(exact) == set(est)
    errors = [abs(est[a] - exact[a]) for a in exact]
    assert sum(errors) / len(errors) <= 0.05
    assert sum(e <= 0.15 for e in errors) >= 0.99 * len(errors)
    assert est[listening.TARGET_ARTIST] == 0.0


def test_head_pairs_are_joined_by_a_key(spark):
    edges = spark.createDataFrame([(f"i{i}", f"m{m}") for i in range(40) for m in range(i % 5 + 1)], "item string, member string")
    signatures = minhash_signatures(edges, "item", "member")
    pairs = similarity.head_pair_signature_distances(edges, "item", "member", signatures, 0.2)
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert len({(r.artist_a, r.artist_b) for r in pairs.collect()}) == pairs.count() == 40 * 39 // 2
    assert "Join Inner, (artist_a" not in plan  # without a key, tasks grow with the square of the partitions
