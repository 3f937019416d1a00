"""The trained recommender: complete lists of new artists that beat the most widely heard ones."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel

from setlens.operators import recommender
from setlens.plans import listening, recommendations
from setlens.storage import new_run_dir

SPLIT = "2026-01-01T00:00:00Z"


def test_lists_are_complete_and_new(spark, odd):
    plays = listening.listens(spark, odd)
    got = recommendations.train_and_recommend(plays, SPLIT, new_run_dir(spark, "test-model")).collect()
    known = defaultdict(set)
    for row in plays.where(f"played_at < timestamp '{SPLIT}'").select("user_id", "artist_name").distinct().collect():
        known[row.user_id].add(row.artist_name)
    artists = set().union(*known.values())
    lists = defaultdict(list)
    for row in sorted(got, key=lambda r: r["rank"]):
        lists[row.user_id].append(row)
    assert set(lists) == {user for user in known if known[user] != artists}
    for user, rows in lists.items():
        assert [r["rank"] for r in rows] == list(range(1, min(10, len(artists - known[user])) + 1))
        assert {r.artist_name for r in rows} <= artists - known[user] and len({r.artist_name for r in rows}) == len(rows)
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)


def test_recommendations_beat_the_popular_lists(spark, data_root):
    folder = new_run_dir(spark, "test-model")
    recommendations.train_and_recommend(listening.listens(spark, f"{data_root}/sf0.1"), SPLIT, folder)
    hits = spark.read.parquet(f"{folder}/hits").first()
    assert hits.n_new > hits.n_hits > hits.n_hits_popular


@pytest.mark.parametrize("first", [12, 100])
def test_the_search_finds_the_best_scores_without_scoring_everything(spark, monkeypatch, first):
    monkeypatch.setattr(recommender, "FIRST_ITEMS", first)
    rows = [(f"m{m}", f"i{i}") for m in range(40) for i in range(90) if (m * 7 + i * i) % (i + 3) < 3 or m == 0 and i < 85]
    folder = new_run_dir(spark, "test-model")
    recommender.train_recommender(spark.createDataFrame(rows, "member string, item string"), "member", "item", folder)
    numbers = [{r.no: r.name for r in spark.read.parquet(f"{folder}/{side}").collect()} for side in ("members", "items")]
    model = ALSModel.load(f"{folder}/model")
    members, items = ({names[r.id]: np.array(r.features) for r in table.collect()} for names, table in zip(numbers, (model.userFactors, model.itemFactors)))
    found = defaultdict(list)
    for row in recommender.recommend_new_items(spark, folder, 10).orderBy("rank").collect():
        assert (row.member, row.item) not in set(rows)
        found[row.member].append(row.score)
    for member, vector in members.items():
        best = sorted((float(vector @ v) for item, v in items.items() if (member, item) not in set(rows)), reverse=True)[:10]
        assert found[member] == pytest.approx(best, abs=1e-5)
