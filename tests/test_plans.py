"""Physical plan shape: pruning, pushdown, one shuffle for signatures, no Python."""

import contextlib
import io

from setlens.plans import clusters, listening


def plan(df, mode="simple") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_signatures_one_shuffle_and_pruned_scan(spark, sf001):
    p = plan(listening.artist_signatures(spark, sf001))
    assert p.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<user_id:string,artist_name:string>" in plan(listening.artist_signatures(spark, sf001), "formatted")
    assert p.count("reflect(") == 1
    assert "EvalPython" not in p and "CartesianProduct" not in p


def test_target_filter_is_pushed_to_the_scan(spark, sf001):
    p = plan(listening._target_signatures(listening.plays(spark, sf001), "artist_name", "user_id", "Ilse Varnholt"))
    assert "EqualTo(artist_name,Ilse Varnholt)" in p


def test_search_and_assignment_plans(spark, sf001):
    for df in (
        listening.jaccard_to_target(spark, sf001),
        listening.minhash_distance_to_target(spark, sf001),
        clusters.cluster_assignments(spark, sf001),
        listening.head_pair_jaccard(spark, sf001),
    ):
        p = plan(df)
        assert "EvalPython" not in p and "CartesianProduct" not in p


def test_assignment_reads_only_names_and_users(spark, sf001):
    p = plan(clusters.cluster_assignments(spark, sf001), "formatted")
    assert "ReadSchema: struct<user_id:string,artist_name:string>" in p
    assert "NestedLoopJoin" not in p  # items and centers meet on equal slot values only


def test_wide_signatures_aggregate_in_chunks(spark, sf001):
    import re

    p = plan(listening.artist_signatures_wide(spark, sf001))
    assert re.search(r"HashAggregate\(keys=\[artist_name#\d+, _c#\d+\]", p)
    assert "EvalPython" not in p
