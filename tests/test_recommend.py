"""Refined clusters, recommendations and their backtest, checked against direct computations."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from setlens.plans import clusters, listening


def test_recommendations_match_brute_force(spark, sf0001):
    got = {(r["user_id"], r["rank"]): r["artist_name"] for r in clusters.recommend_from_clusters(spark, sf0001, k=3).collect()}
    assigned = {r["artist_name"]: r["cluster_id"] for r in clusters.cluster_assignments(spark, sf0001).collect() if r["cluster_id"]}
    plays = listening.plays(spark, sf0001).collect()
    listeners, played, score = {}, {}, {}
    for r in plays:
        listeners.setdefault(r["artist_name"], set()).add(r["user_id"])
        played.setdefault(r["user_id"], set()).add(r["artist_name"])
        c = assigned.get(r["artist_name"])
        if c:
            score[(r["user_id"], c)] = score.get((r["user_id"], c), 0) + 1
    want = {}
    for u, arts in played.items():
        cands = [
            (-score[(u, c)], -len(listeners[a]), a)
            for a, c in assigned.items()
            if a not in arts and (u, c) in score
        ]
        for rank, (_, _, a) in enumerate(sorted(cands)[:3], 1):
            want[(u, rank)] = a
    assert got == want


def test_refined_clusters_match_a_plain_loop(spark, sf0001):
    got = {r["cluster_id"]: r for r in clusters.refine_seed_clusters(spark, sf0001).collect()}
    artists = {r["artist_name"]: r["signature"] for r in listening.artist_signatures(spark, sf0001).collect()}
    centers = {r["cluster_id"]: list(r["signature"]) for r in clusters.center_signatures(spark, sf0001).collect()}
    before, total = None, float("inf")
    while True:
        nearest = {a: min((1 - sum(x == y for x, y in zip(s, c)) / 20, k) for k, c in centers.items()) for a, s in artists.items()}
        assert sum(d for d, _ in nearest.values()) <= total + 1e-9
        total = sum(d for d, _ in nearest.values())
        if before == {a: k for a, (_, k) in nearest.items()}:
            break
        before = {a: k for a, (_, k) in nearest.items()}
        for k in set(before.values()):
            slots = zip(*[artists[a] for a in artists if before[a] == k])
            centers[k] = [min(Counter(x).items(), key=lambda v: (-v[1], v[0]))[0] for x in slots]
    assert {k: list(r["signature"]) for k, r in got.items()} == centers
    assert {k: r["n_artists"] for k, r in got.items()} == {k: sum(x == k for x in before.values()) for k in centers}
    assert abs(sum(r["n_artists"] * (r["mean_distance"] or 0) for r in got.values()) - total) < 1e-9


def test_backtest_matches_a_plain_count(spark, sf0001):
    plays, centers = listening.listens(spark, sf0001), clusters.parse_center_lines(spark, sf0001)
    split_at = F.lit("2025-06-01T00:00:00Z").cast("timestamp")
    got = sorted(tuple(r) for r in clusters.backtest_recommendations(plays, centers, split_at, k=4).collect())
    known, later, recommended = defaultdict(set), defaultdict(set), defaultdict(set)
    for user, artist, early in plays.select("user_id", "artist_name", F.col("played_at") < split_at).distinct().collect():
        (known if early else later)[user].add(artist)
    for r in clusters.recommend(plays.where(F.col("played_at") < split_at), centers, 4).collect():
        recommended[r["user_id"]].add(r["artist_name"])
    listeners = Counter(a for own in known.values() for a in own)
    popular = sorted(listeners, key=lambda a: (-listeners[a], a))
    want = []
    for user, own in known.items():
        new, top = later[user] - own, [a for a in popular if a not in own][:4]
        if new:
            want.append((user, len(new), len(recommended[user] & new), len(new.intersection(top))))
    assert got == sorted(want) and got


def small_backtest(spark, plays):
    centers = spark.createDataFrame([("c1", ["ann", "bob"]), ("c2", ["cy"])], "cluster_id string, members array<string>")
    return clusters.backtest_recommendations(plays, centers, F.lit("2025-06-01T00:00:00Z").cast("timestamp"), k=2)


def test_backtest_of_repeated_plays_and_missing_values(spark):
    old, new = "2025-01-01T00:00:00Z", "2025-07-01T00:00:00Z"
    rows = [
        ("ann", "A", old), ("ann", "A", old), ("ann", "A", new), ("ann", "B", new), ("ann", "B", new),
        ("bob", "A", old), ("bob", "B", old), ("bob", None, old), ("bob", None, new), ("bob", "C", None),
        ("cy", "C", old), ("cy", "A", None), (None, "C", old), (None, "A", new), ("dee", "A", new),
    ]
    plays = spark.createDataFrame(rows, "user_id string, artist_name string, played_at string")
    got = small_backtest(spark, plays.withColumn("played_at", F.col("played_at").cast("timestamp"))).collect()
    # A missing name always counts as new. C and the missing name come before B among the widely heard artists.
    assert sorted(tuple(r) for r in got) == [("ann", 1, 1, 0), ("bob", 1, 0, 0)]


def test_backtest_reads_the_plays_once(spark, sf0001):
    plays, read = listening.listens(spark, sf0001).select("user_id", "artist_name", "played_at"), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    assert small_backtest(spark, plays.mapInArrow(counted, plays.schema)).collect()
    assert read.value == plays.count()
