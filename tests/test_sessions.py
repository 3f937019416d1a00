"""Sessions from a stream with late, repeated and restarted deliveries, against a plain loop."""

import random
from datetime import datetime, timedelta, timezone

from setlens.storage import new_run_dir, stored
from setlens.streaming import sessions
from setlens.streaming.queries import StreamPaths

SCHEMA = "user_id string, played_at timestamp, artist_name string, track_name string, received_at timestamp"


def plain_sessions(rows):
    found = []
    for user, at, artist, _ in sorted({r[:4] for r in rows}, key=lambda r: (r[0], r[1])):
        if found and found[-1][0] == user and at - found[-1][2] < timedelta(minutes=30):
            last = found[-1]
            found[-1] = (user, last[1], at, last[3] + 1, last[4] | {artist})
        else:
            found.append((user, at, at, 1, {artist}))
    return sorted((*s[:4], len(s[4])) for s in found)


def test_late_plays_correct_written_sessions(spark):
    r = random.Random(3)
    start = datetime(2024, 5, 1, tzinfo=timezone.utc)
    rows = [(f"u{r.randrange(4)}", start + timedelta(minutes=5 * r.randrange(900)), f"a{r.randrange(5)}", "t", start) for _ in range(400)]
    rows += [("edge", start + timedelta(minutes=m), "a", "t", start) for m in (0, 30, 59)]  # 30 minutes apart is another session
    rows += [("old", datetime(1970, 1, 1, 0, 1, tzinfo=timezone.utc), "a", "t", start)]
    rows += [(*x[:4], start + timedelta(days=9)) for x in rows[::7]]  # received again much later
    joined = [("late", start + timedelta(minutes=m), f"b{m}", "t", start) for m in (0, 40, 20)]  # the last play joins two sessions
    batches = [rows[0::3] + joined[:1], rows[1::3] + joined[1:2], rows[2::3] + joined[2:]]
    landing, paths = new_run_dir(spark, "landing"), StreamPaths.fresh(spark, "test_sessions")
    for i, batch in enumerate(batches):  # each batch arrives after a restart
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.parquet(f"{landing}/part{i}")
        source = spark.readStream.schema(SCHEMA).option("recursiveFileLookup", True).parquet(landing)
        query = sessions.start_sessions(source, paths)
        query.awaitTermination()
        assert query.exception() is None
        seen = [x for b in batches[: i + 1] for x in b]
        got = [(*x[:1], *(t.astimezone(timezone.utc) for t in x[1:3]), *x[3:]) for x in sessions.read_sessions(spark, paths).collect()]
        assert sorted(got) == plain_sessions(seen)


def test_a_repeated_batch_changes_nothing(spark):
    start = datetime(2024, 5, 1, tzinfo=timezone.utc)
    paths = StreamPaths.fresh(spark, "test_sessions")
    log = sessions.SessionLog(paths.sink)
    for epoch, minute in ((0, 0), (1, 10), (1, 10)):
        log(spark.createDataFrame([("u", start + timedelta(minutes=minute), "a", "t", start)], SCHEMA), epoch)
    assert [(x.n_plays, x.n_artists) for x in sessions.read_sessions(spark, paths).collect()] == [(2, 1)]


def test_a_batch_is_joined_to_known_sessions_in_one_pass(spark, monkeypatch):
    steps = []

    def recorded(df, *name):
        steps.append(name)
        return stored(df, *name)

    monkeypatch.setattr(sessions, "stored", recorded)
    start = datetime(2024, 5, 1, tzinfo=timezone.utc)
    paths = StreamPaths.fresh(spark, "test_sessions")
    log = sessions.SessionLog(paths.sink)
    for epoch, minutes in enumerate(((0, 50, 200), (25,))):  # the second batch joins the first two sessions
        log(spark.createDataFrame([("u", start + timedelta(minutes=m), f"a{m}", "t", start) for m in minutes], SCHEMA), epoch)
    assert sorted((x.n_plays, x.n_artists) for x in sessions.read_sessions(spark, paths).collect()) == [(1, 1), (3, 3)]
    assert len(steps) == 2  # the new runs of each batch; nothing else is stored on the way
