"""Full plays from raw log lines: marks, line ends, stray tabs, times and repeated files."""

from datetime import datetime, timezone

from setlens.plans.full_plays import load_full_plays
from setlens.storage import new_run_dir

# made-up log lines for the test, most deliberately malformed
GOOD = "u1\t2024-02-29T10:00:00Z\t\tA\tid\tT"
LINES = [
    "\ufeff" + GOOD, GOOD + "\r", GOOD + "\t\t", GOOD + "\tx", "\ufeff" + GOOD, "u1\t2023-02-29T10:00:00Z\t\tA\tid\tT",
    "u1\t2024-01-01T10:00:00Z\tid\t\t\t", "u1\t2024-01-01T10:00:00Z\tid\t\t\tT", "", "user\ttime\ta\tb\tc\td", "u1\t2024-01-01\ta\tb\tc\td", None,
]


def test_plays_and_rejected_lines(spark):
    lines = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(LINES)] + [("g", 1, GOOD)], "file_name string, line_no long, line string")
    loaded = load_full_plays(lines, new_run_dir(spark, "test-full-plays"))
    rows = {(r.user_id, r.played_at.astimezone(timezone.utc), r.artist_mbid, r.artist_name, r.track_mbid, r.track_name) for r in loaded.plays.collect()}
    ten = [datetime(2024, m, d, 10, tzinfo=timezone.utc) for m, d in ((2, 29), (1, 1))]
    marked = ("\ufeffu1", ten[0], None, "A", "id", "T")  # a mark counts as text after the first line
    assert rows == {("u1", ten[0], None, "A", "id", "T"), marked, ("u1", ten[1], "id", "", None, "T")}
    assert loaded.plays.count() == 3
    reasons = {r.line_no: (r.line, r.reason) for r in loaded.rejected.collect()}
    want = {4: "fields", 6: "time", 7: "names", 9: "fields", 10: "time", 11: "time", 12: "fields"}
    assert reasons == {n: (LINES[n - 1], why) for n, why in want.items()}
