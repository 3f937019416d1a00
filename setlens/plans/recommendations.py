"""Artist recommendations from a trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlens.operators.recommender import recommend_new_items, train_recommender
from setlens.plans import listening
from setlens.plans.clusters import count_hits
from setlens.storage import new_run_dir, stored


def train_and_recommend(plays: DataFrame, split_at: str, folder: str, k: int = 10) -> DataFrame:
    """``k`` new artists for every user with a play before ``split_at``, by a model of these plays alone.

    The model is stored in ``<folder>/model``. ``<folder>/hits`` gets one row with the later plays'
    totals: ``n_new`` new artists, ``n_hits`` of them recommended, and ``n_hits_popular`` on the
    lists of the most widely heard artists.
    """
    spark, time = plays.sparkSession, F.lit(split_at).cast("timestamp")
    train_recommender(plays.where(F.col("played_at") < time), listening.MEMBER, listening.ITEM, f"{folder}/model")
    found = recommend_new_items(spark, f"{folder}/model", k)
    found = stored(found.withColumnsRenamed({"member": listening.MEMBER, "item": listening.ITEM}), "recommendations")
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_new", "n_hits", "n_hits_popular")]
    count_hits(plays, found, time, k).agg(*totals).write.parquet(f"{folder}/hits")
    return found


def trained_artist_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten new artists for every user, by a model trained on the plays up to the end of 2025."""
    return train_and_recommend(listening.listens(spark, folder), "2026-01-01T00:00:00Z", new_run_dir(spark, "artist-recommender"))
