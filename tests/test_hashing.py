"""The classic hash family, golden signatures and signature algebra."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from setlens.functions.hashing import COMPAT, compat_base, java_string_hash, java_string_hash_fold, wide_family
from setlens.operators.minhash import (
    hash_collision_groups,
    member_hashes,
    merge_signatures,
    minhash_signatures,
    signatures_from_sets,
)

# member, x, slot 0, slot 1, slot 19
HASH_CASES = [
    ("", 0, 73, 79, 173),
    ("a", 97, 267, 370, 6),
    ("Aa", 2112, 261, 361, 793),
    ("BB", 2112, 261, 361, 793),
    ("42", 1662, 370, 20, 122),
    ("user_000836", 2133002401, 298, 921, 593),
    ("Björk", 64350279, 663, 964, 938),
    ("😀", 1772899, 245, 337, 225),
    ("polygenelubricants", -2147483648, -310, 0, -811),
]


def user(n):
    return f"user_{n:06d}"


GOLDEN_SETS = {
    "Mark Knopfler": [2, 11, 17, 95, 218, 260, 261, 269, 313, 348, 349, 407, 423, 426, 427, 490, 530, 577, 603, 655,
                      666, 691, 702, 705, 861, 906, 934, 937, 986],
    "Mark Knopfler & Eric Clapton": [836],
    "Mark Knopfler & Chet Atkins": [918],
    "Mark Knopfler & Emmylou Harris": [162, 500, 532, 680, 691, 705, 914],
}

GOLDEN_SIGNATURES = {
    "Mark Knopfler": [22, 50, 10, 58, 57, 14, 15, 10, 27, 8, 10, 4, 74, 68, 1, 9, 1, 3, 5, 36],
    "Mark Knopfler & Eric Clapton": [298, 921, 141, 372, 830, 50, 502, 731, 174, 853, 83, 762, 209, 436, 896, 564,
                                     236, 467, 137, 593],
    "Mark Knopfler & Chet Atkins": [514, 236, 681, 119, 0, 445, 320, 765, 640, 958, 404, 722, 601, 35, 927, 234, 554,
                                    1, 310, 189],
    "Mark Knopfler & Emmylou Harris": [18, 50, 34, 57, 44, 248, 140, 89, 148, 65, 25, 106, 77, 0, 31, 9, 37, 8, 149,
                                       97],
}


def golden_edges(spark):
    rows = [(item, user(m)) for item, ms in GOLDEN_SETS.items() for m in ms]
    return spark.createDataFrame(rows, "item string, member string")


def java_hash(s: str) -> int:
    data = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i : i + 2], "big")) & 0xFFFFFFFF
    return h - 2**32 if h >= 2**31 else h


def test_hash_edge_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in HASH_CASES], "member string")
    got = {
        r["member"]: r
        for r in df.select("member", compat_base(F.col("member")).alias("x"))
        .join(member_hashes(df, "member"), "member")
        .collect()
    }
    for member, x, h0, h1, h19 in HASH_CASES:
        r = got[member]
        assert (r["x"], r["hashes"][0], r["hashes"][1], r["hashes"][19]) == (x, h0, h1, h19), member


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_java_hash_matches_definition(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    rows = df.select("m", java_string_hash(F.col("m")).alias("a"), java_string_hash_fold(F.col("m")).alias("b")).collect()
    for r in rows:
        assert r["a"] == r["b"] == java_hash(r["m"])


def test_golden_signatures_from_edges_and_sets(spark):
    edges = golden_edges(spark)
    direct = {r["item"]: list(r["signature"]) for r in minhash_signatures(edges, "item", "member").collect()}
    sets = edges.groupBy("item").agg(F.collect_set("member").alias("members"))
    from_sets = {r["item"]: list(r["signature"]) for r in signatures_from_sets(sets, "item", "members").collect()}
    assert direct == GOLDEN_SIGNATURES
    assert from_sets == GOLDEN_SIGNATURES


def test_duplicates_and_partitioning_do_not_change_signatures(spark):
    edges = golden_edges(spark)
    noisy = edges.unionByName(edges).repartition(7)
    got = {r["item"]: list(r["signature"]) for r in minhash_signatures(noisy, "item", "member").collect()}
    assert got == GOLDEN_SIGNATURES


def test_merge_of_any_split_equals_whole(spark):
    edges = golden_edges(spark).withColumn("k", F.pmod(F.xxhash64("member"), F.lit(3)))
    parts = [minhash_signatures(edges.where(F.col("k") == i), "item", "member") for i in range(3)]
    merged = {r["item"]: list(r["signature"]) for r in merge_signatures(parts, "item").collect()}
    assert merged == GOLDEN_SIGNATURES


def test_merge_refuses_mixed_families(spark):
    edges = golden_edges(spark)
    a = minhash_signatures(edges, "item", "member", COMPAT)
    b = minhash_signatures(edges, "item", "member", wide_family(20))
    try:
        merge_signatures([a, b], "item")
    except ValueError as e:
        assert "different hash families" in str(e)
    else:
        raise AssertionError("mixed families were merged")


def test_empty_set_gives_null_signature(spark):
    sets = spark.createDataFrame([("x", [])], "item string, members array<string>")
    assert signatures_from_sets(sets, "item", "members").first()["signature"] is None


def test_collision_groups(spark):
    df = spark.createDataFrame([(user(1),), (user(234),), (user(467),), ("Aa",), ("BB",), ("a",)], "member string")
    groups = {tuple(r["users"]): r["n_users"] for r in hash_collision_groups(member_hashes(df, "member"), "member").collect()}
    assert groups == {(user(1), user(234), user(467)): 3, ("Aa", "BB"): 2}


def test_wide_family_slots_differ(spark):
    df = spark.createDataFrame([("a", "u1"), ("a", "u2")], "item string, member string")
    sig = minhash_signatures(df, "item", "member", wide_family(64)).first()["signature"]
    assert len(sig) == 64 and len(set(sig)) > 50


def test_row_hashes_and_pair_distance(spark):
    from setlens.operators.minhash import with_member_hashes
    from setlens.operators.similarity import with_signature_distance

    df = with_member_hashes(spark.createDataFrame([("user_000836",), ("Aa",)], "member string"), "member")
    got = {r["member"]: list(r["hashes"]) for r in df.collect()}
    assert got["user_000836"] == GOLDEN_SIGNATURES["Mark Knopfler & Eric Clapton"]
    pairs = spark.createDataFrame(
        [(GOLDEN_SIGNATURES["Mark Knopfler"], GOLDEN_SIGNATURES["Mark Knopfler & Emmylou Harris"])],
        "a array<bigint>, b array<bigint>",
    )
    assert with_signature_distance(pairs, "a", "b").first()["distance"] == 0.9
