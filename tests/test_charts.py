"""Weekly charts, worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from setlens.plans import charts
from tests.test_plans import plan

MONDAY = dt.date(2025, 3, 3)


def test_previous_rank_is_that_of_the_week_before(spark):
    played = [
        (0, "A", ["ann", "bob", "cy"]), (0, "B", ["ann", "bob", "bob"]), (0, "C", ["ann", "bob"]), (0, None, ["ann"]),
        (1, "B", ["ann", "bob"]), (1, "D", ["ann"]), (1, None, ["ann"]), (1, "E", [None]),
        (2, "A", ["ann"]), (2, "D", ["ann", "bob"]), (4, "D", ["ann"]), (None, "D", ["ann"]),
    ]
    rows = [(u, w if w is None else (MONDAY + dt.timedelta(7 * w + 6)).isoformat() + "T23:00:00Z", a) for w, a, users in played for u in users]
    plays = spark.createDataFrame(rows, "user_id string, played_at string, artist_name string")
    got = charts.weekly_charts(plays.withColumn("played_at", F.col("played_at").cast("timestamp")), length=3).collect()
    want = [
        (0, 1, "A", 3, 3, None), (0, 2, "B", 2, 3, None), (0, 3, "C", 2, 2, None),
        (1, 1, "B", 2, 2, 2), (1, 2, None, 1, 1, None), (1, 3, "D", 1, 1, None),
        (2, 1, "D", 2, 2, 3), (2, 2, "A", 1, 1, None),
        (4, 1, "D", 1, 1, None), (None, 1, "D", 1, 1, None),
    ]
    assert {tuple(r) for r in got} == {(w if w is None else MONDAY + dt.timedelta(7 * w), *rest) for w, *rest in want}
    assert len(got) == len(want)


def test_a_missing_name_has_no_previous_rank(spark):
    plays = spark.createDataFrame([("ann", f"2025-03-{day}T12:00:00Z", None) for day in ("04", "11")], "user_id string, played_at string, artist_name string")
    got = charts.weekly_charts(plays.withColumn("played_at", F.col("played_at").cast("timestamp"))).collect()
    assert sorted((r["week_start"], r["rank"], r["previous_rank"]) for r in got) == [(MONDAY, 1, None), (MONDAY + dt.timedelta(7), 1, None)]


def test_charts_clean_the_plays_once(spark, sf001):
    p = plan(charts.weekly_artist_charts(spark, sf001)).splitlines()
    assert sum("Exchange hashpartitioning(user_id#" in x and "track_name#" in x for x in p) == 1
