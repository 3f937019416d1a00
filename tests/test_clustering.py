"""Center files, assignment, ties, rosters and sizes."""

from pyspark.sql import functions as F

from setlens.functions.hashing import COMPAT
from setlens.operators import clustering
from setlens.operators.minhash import minhash_signatures
from setlens.sources.centers import center_members, parse_center_lines
from tests.test_hashing import golden_edges

CENTER_FILE = [
    "id,users",
    "c1,user_000836",
    "c2,user_000001",
    "c3,user_000162,user_000500,user_000532,user_000680,user_000691,user_000705,user_000914",
    "c2,user_000836,,",
]


def center_lines(spark, lines):
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no long, line string")


def test_parse_center_file(spark):
    lines = CENTER_FILE + ["", "c4", "c5, u1", 'c6,"q",x\r', "c7,a,,b"]
    got = {r["cluster_id"]: list(r["members"]) for r in parse_center_lines(center_lines(spark, lines)).collect()}
    assert got["c2"] == ["user_000836"]
    assert got["c4"] == ["c4"]
    assert got["c5"] == [" u1"]
    assert got["c6"] == ['"q"', "x\r"]
    assert got["c7"] == ["a", "", "b"]
    assert "" not in got and "id" not in got


def _assign(spark, lines):
    sigs = minhash_signatures(golden_edges(spark), "item", "member")
    centers = parse_center_lines(center_lines(spark, lines))
    csigs = clustering.center_signatures(centers, COMPAT, "member")
    return clustering.assign_clusters(sigs, csigs, "item")


def test_assignments_and_ties(spark):
    got = {r["item"]: (r["cluster_id"], r["distance"]) for r in _assign(spark, CENTER_FILE).collect()}
    assert got == {
        "Mark Knopfler": ("c3", 0.9),
        "Mark Knopfler & Emmylou Harris": ("c3", 0.0),
        "Mark Knopfler & Eric Clapton": ("c1", 0.0),
        "Mark Knopfler & Chet Atkins": ("c1", 1.0),
    }


def test_header_only_gives_null_clusters(spark):
    rows = _assign(spark, ["id,users"]).collect()
    assert len(rows) == 4 and all(r["cluster_id"] is None and r["distance"] is None for r in rows)


def test_rosters_skip_empty_clusters_and_partition_items(spark):
    assigned = _assign(spark, CENTER_FILE)
    rosters = {r["cluster_id"]: list(r["items"]) for r in clustering.cluster_rosters(assigned, "item").collect()}
    assert set(rosters) == {"c1", "c3"}
    items = sorted(i for v in rosters.values() for i in v)
    assert items == sorted(r["item"] for r in assigned.collect())
    assert rosters["c3"] == ["Mark Knopfler", "Mark Knopfler & Emmylou Harris"]


def test_ties_are_stable_under_repartitioning(spark):
    sigs = minhash_signatures(golden_edges(spark).repartition(5), "item", "member")
    centers = parse_center_lines(center_lines(spark, CENTER_FILE).repartition(3))
    csigs = clustering.center_signatures(centers, COMPAT, "member")
    got = {r["item"]: r["cluster_id"] for r in clustering.assign_clusters(sigs, csigs, "item").collect()}
    assert got["Mark Knopfler & Eric Clapton"] == "c1"


def test_center_distance_table_agrees_with_assignment(spark):
    sigs = minhash_signatures(golden_edges(spark), "item", "member")
    centers = parse_center_lines(center_lines(spark, CENTER_FILE))
    csigs = clustering.center_signatures(centers, COMPAT, "member")
    table = clustering.center_distances(sigs, csigs, "item")
    assert table.count() == 4 * 3
    best = table.groupBy("item").agg(F.min(F.struct("distance", "cluster_id")).alias("b")).select("item", "b.cluster_id")
    assigned = clustering.assign_clusters(sigs, csigs, "item").select("item", "cluster_id")
    assert sorted(best.collect()) == sorted(assigned.collect())


def test_exact_assignment(spark):
    centers = parse_center_lines(center_lines(spark, CENTER_FILE))
    got = {
        r["item"]: (r["cluster_id"], r["distance"])
        for r in clustering.assign_clusters_exact(golden_edges(spark), "item", "member", centers).collect()
    }
    assert got["Mark Knopfler & Emmylou Harris"] == ("c3", 0.0)
    assert got["Mark Knopfler & Eric Clapton"] == ("c1", 0.0)
    assert got["Mark Knopfler & Chet Atkins"] == ("c1", 1.0)
    assert got["Mark Knopfler"] == ("c3", 1 - 2 / 34)


def test_center_members_distinct(spark):
    centers = parse_center_lines(center_lines(spark, ["id", "c1,a,a,b"]))
    assert sorted(tuple(r) for r in center_members(centers, "m").collect()) == [("c1", "a"), ("c1", "b")]
