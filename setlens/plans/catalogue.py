"""Queries over the artist catalogue (``artists``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlens.operators import sets
from setlens.plans import listening, sql
from setlens.sources.tables import read_table


def artist_tags(spark: SparkSession, folder: str) -> DataFrame:
    """``artist_name, tag`` edges; null lists and null tags add nothing."""
    return (
        read_table(spark, folder, "artists")
        .select("artist_name", F.explode("tags").alias("tag"))
        .where(F.col("tag").isNotNull())
    )


def similar_artists_by_tags(spark: SparkSession, folder: str, target: str = listening.TARGET_ARTIST) -> DataFrame:
    """Exact Jaccard distance of every artist name's tag set to the target's."""
    return sets.jaccard_to_target(artist_tags(spark, folder), "artist_name", "tag", target)


SIMILAR_ARTISTS_BY_TAGS_SQL = "SELECT artist_name, distance FROM " + sql.overlap_sql(
    "(SELECT artist_name, unnest(tags) AS tag FROM artists)", "artist_name", "tag", listening.TARGET_ARTIST
)
