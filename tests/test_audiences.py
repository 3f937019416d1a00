"""Audience sizes by period and audiences inside larger ones, against plain counts."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest

from setlens.operators import containment
from setlens.operators.audiences import audiences_by_week, daily_audiences
from setlens.operators.containment import contained_sets
from setlens.storage import stored


def test_audiences_of_periods(spark):
    r = random.Random(1)
    start = datetime(2019, 12, 20, tzinfo=timezone.utc)
    plays = [("a", f"u{r.randrange(4000)}", start + timedelta(seconds=r.randrange(500 * 86400))) for _ in range(30_000)]
    plays += [("b", "u1", start), ("b", None, start), ("b", "u2", datetime(1970, 1, 1, 3, tzinfo=timezone.utc)), ("b", "u3", None)]
    # a play on the last day that a year's period covers, and one on the day before
    sunday = datetime(2021, 1, 3, 23, 59, 59, tzinfo=timezone.utc)
    plays += [("c", "u1", sunday), ("c", "u2", sunday - timedelta(days=364)), ("c", "u3", sunday - timedelta(days=365))]
    events = spark.createDataFrame(plays + plays[-9:], "item string, member string, time timestamp")
    days = defaultdict(set)
    for item, member, time in plays:
        if time:
            days[item, time.date()].add(member)
    ends = {(item, day + timedelta(days=6 - day.weekday())) for item, day in days}
    found = audiences_by_week(daily_audiences(events, "item", "member", "time"), "item").collect()
    assert {(x.item, x.period_end) for x in found} == ends and len(found) == len(ends)
    for x in found:
        for size, got in ((7, x.users_7d), (28, x.users_28d), (365, x.users_365d)):
            heard = set().union(*[days.get((x.item, x.period_end - timedelta(days=i)), set()) for i in range(size)]) - {None}
            assert abs(got - len(heard)) <= 0.05 * len(heard)
    assert {x.users_365d for x in found if x.item == "c" and x.period_end == date(2021, 1, 3)} == {2}


def test_contained_sets_are_exact(spark):
    r = random.Random(2)
    sets = {f"s{i}": set(r.sample(range(300), r.choice((4, 5, 6, 9, 20, 60)))) for i in range(60)}
    for i in range(60):  # mostly inside another set, which may be far larger
        base = sorted(sets[f"s{r.randrange(60)}"])
        sets[f"t{i}"] = set(r.sample(base, max(1, len(base) * 2 // 3))) | {r.randrange(300)}
    sets["all"] = set(range(300))
    rows = [(item, str(m)) for item, members in sets.items() for m in members]
    found = contained_sets(spark.createDataFrame(rows + rows[:50] + [("s1", None)], "item string, member string"), "item", "member").collect()
    want = {
        (a, b, len(x & y), len(x))
        for a, x in sets.items() for b, y in sets.items() if 5 <= len(x) < len(y) and len(x & y) / len(x) >= 0.8
    }
    assert len(found) == len(want) and {tuple(r)[:4] for r in found} == want
    assert any(b != "all" for _, b, _, _ in want)
    with pytest.raises(ValueError):
        contained_sets(spark.createDataFrame(rows, "item string, member string"), "item", "member", min_share=0.4)


def test_contained_sets_send_no_row_for_each_pair(spark, monkeypatch):
    """Every two of these sets share members, but none lies in another one; many parts give the same rows."""
    plans = []

    def recorded(df, *name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, *name)

    monkeypatch.setattr(containment, "stored", recorded)
    monkeypatch.setattr(containment, "PART_MEMBERS", 200)
    rows = [(f"s{i}", m) for i in range(60) for m in range(120) if m % 60 != i and (m * (i + 1)) % 7 < 3]
    rows += [("part", m) for i, m in rows if i == "s5"][:20]
    sets = defaultdict(set)
    for item, m in rows:
        sets[item].add(m)
    found = contained_sets(spark.createDataFrame(rows, "item string, member int"), "item", "member").collect()
    want = {(a, b, len(x & y)) for a, x in sets.items() for b, y in sets.items() if len(x) < len(y) and len(x & y) / len(x) >= 0.8}
    assert {tuple(r)[:3] for r in found} == want and len(found) == len(want)
    assert plans and not any("keys=[item" in line and "large" in line for plan in plans for line in plan.splitlines())
