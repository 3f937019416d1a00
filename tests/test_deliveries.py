"""Loading log files that arrive in pieces. Lines and deliveries are made up for the tests."""

from datetime import datetime

import pytest

from setlens.storage import new_run_dir
from setlens.streaming.deliveries import load_deliveries, read_delivered_plays, read_delivered_rejects, write_delivered

LINES = [("f1", i, f"u{i}\tt\tid\tA{i}" if i % 4 else "too short") for i in range(1, 13)] + [("f2", 1, "u9\tt\tid\tB")]
DELIVERIES = [
    (7, "f1", 5, 8, datetime(2024, 1, 1)),  # the second piece comes first
    (3, "f1", 1, 4, datetime(2024, 1, 2)),
    (9, "f1", 3, 10, datetime(2024, 1, 2)),  # sent again from earlier on
    (1, "f2", 1, 1, datetime(2024, 1, 3)),
]


@pytest.mark.parametrize("loaded", range(5))
def test_every_stop_gives_the_same_table(spark, loaded):
    lines = spark.createDataFrame(LINES, "file_name string, line_no long, line string")
    schema = "delivery_id long, file_name string, first_line long, last_line long, delivered_at timestamp"
    table = new_run_dir(spark, "test-deliveries")
    load_deliveries(lines, spark.createDataFrame(DELIVERIES[:loaded], schema), table)
    if loaded < 4:  # a run that ends while it writes, before it saves its progress
        write_delivered(lines.where("line_no < 7"), spark.createDataFrame(DELIVERIES[loaded:][:1], schema), table, 2)
    load_deliveries(lines, spark.createDataFrame(DELIVERIES, schema), table)
    first = {(f, i): (d, 1 + (place >= loaded)) for place, (d, f, a, b, _) in reversed([*enumerate(DELIVERIES)]) for i in range(a, b + 1)}
    plays = {(r.file_name, r.line_no): (r.delivery_id, r.run) for r in read_delivered_plays(spark, table).collect()}
    rejects = [(r.file_name, r.line_no, r.line) for r in read_delivered_rejects(spark, table).collect()]
    assert plays == {k: v for k, v in first.items() if k[0] == "f2" or k[1] % 4}
    assert sorted(rejects) == [("f1", 4, "too short"), ("f1", 8, "too short")]
