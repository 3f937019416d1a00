"""Properties over random small inputs: symmetry, ranges and partitions."""

from hypothesis import given, settings
from hypothesis import strategies as st

from setlens.functions.hashing import COMPAT
from setlens.operators import clustering, sets, similarity
from setlens.operators.minhash import minhash_signatures
from setlens.sources.centers import parse_center_lines

ITEMS = st.sampled_from(["a", "b", "c", "d", "e"])
MEMBERS = st.sampled_from([f"u{i}" for i in range(12)])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(ITEMS, MEMBERS), min_size=2, max_size=40))
def test_distances_are_symmetric_and_bounded(spark, rows):
    edges = spark.createDataFrame(rows, "item string, member string")
    items = sorted({i for i, _ in rows})
    exact, est = {}, {}
    sigs = minhash_signatures(edges, "item", "member")
    for t in items:
        for r in sets.jaccard_to_target(edges, "item", "member", t).collect():
            exact[(t, r["item"])] = r["distance"]
        for r in similarity.signature_distance_to_target(sigs, "item", t).collect():
            est[(t, r["item"])] = r["distance"]
    for (a, b), d in exact.items():
        assert 0.0 <= d <= 1.0 and d == exact[(b, a)]
        assert 0.0 <= est[(a, b)] <= 1.0 and est[(a, b)] == est[(b, a)]
    assert all(exact[(t, t)] == 0.0 and est[(t, t)] == 0.0 for t in items)


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(ITEMS, MEMBERS), min_size=1, max_size=30),
    st.lists(st.lists(MEMBERS, min_size=1, max_size=4), min_size=1, max_size=4),
)
def test_rosters_partition_the_items(spark, rows, centers):
    edges = spark.createDataFrame(rows, "item string, member string")
    lines = ["id,users"] + [f"k{i}," + ",".join(ms) for i, ms in enumerate(centers)]
    center_df = parse_center_lines(
        spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no long, line string")
    )
    sigs = minhash_signatures(edges, "item", "member")
    csigs = clustering.center_signatures(center_df, COMPAT, "member")
    assigned = clustering.assign_clusters(sigs, csigs, "item")
    nearest = {}
    for item, cluster_id, distance in clustering.center_distances(sigs, csigs, "item").collect():
        nearest[item] = min(nearest.get(item, (2.0, "")), (distance, cluster_id))
    assert {r["item"]: (r["distance"], r["cluster_id"]) for r in assigned.collect()} == nearest
    rosters = [i for r in clustering.cluster_rosters(assigned, "item").collect() for i in r["items"]]
    assert sorted(rosters) == sorted({i for i, _ in rows})
