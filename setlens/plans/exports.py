"""Text exports of the parsed-log results.

Each function writes its lines as part files into a new folder under the
session's work folder, fails if that folder exists, and returns the folder
read back as ``line`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlens.plans import clusters, listening
from setlens.sinks import text as sink
from setlens.storage import new_run_dir

ITEM = listening.ITEM


def _export(spark: SparkSession, df: DataFrame, line, name: str) -> DataFrame:
    path = sink.write_lines(df, line, new_run_dir(spark, name))
    return spark.read.text(path).withColumnRenamed("value", "line")


def export_play_counts_text(spark: SparkSession, folder: str) -> DataFrame:
    """``(artist,n)`` lines of per-artist play counts."""
    df = listening.artist_play_counts(spark, folder)
    return _export(spark, df, sink.count_line(F.col(ITEM), F.col("n")), "export_play_counts_text")


EXPORT_PLAY_COUNTS_TEXT_SQL = (
    "SELECT '(' || artist_name || ',' || count(*)::VARCHAR || ')' AS line FROM listens GROUP BY artist_name"
)


def export_listener_sets_text(spark: SparkSession, folder: str) -> DataFrame:
    """``(artist,[u1, u2])`` lines of sorted distinct users."""
    df = listening.artist_listener_sets(spark, folder)
    return _export(spark, df, sink.set_line(F.col(ITEM), F.col("users")), "export_listener_sets_text")


EXPORT_LISTENER_SETS_TEXT_SQL = (
    "SELECT '(' || artist_name || ',[' || array_to_string(list_sort(list(DISTINCT user_id)), ', ') || '])' AS line "
    "FROM listens WHERE user_id IS NOT NULL GROUP BY artist_name"
)


def export_signatures_text(spark: SparkSession, folder: str) -> DataFrame:
    """``(artist, s0, ..., s19)`` lines of 20-slot signatures."""
    df = listening.artist_signatures(spark, folder)
    return _export(spark, df, sink.signature_line(F.col(ITEM), F.col("signature")), "export_signatures_text")


EXPORT_SIGNATURES_TEXT_SQL = (
    f"SELECT '(' || artist_name || ', ' || array_to_string(signature, ', ') || ')' AS line FROM "
    f"({listening.ARTIST_SIGNATURES_SQL})"
)


def export_distances_text(spark: SparkSession, folder: str) -> DataFrame:
    """``(artist,distance)`` lines of artists close to the target."""
    df = listening.similar_artists_exact(spark, folder)
    return _export(spark, df, sink.distance_line(F.col(ITEM), F.col("distance")), "export_distances_text")


EXPORT_DISTANCES_TEXT_SQL = (
    f"SELECT '(' || artist_name || ',' || distance::VARCHAR || ')' AS line FROM ({listening.SIMILAR_ARTISTS_EXACT_SQL})"
)


def export_assignments_text(spark: SparkSession, folder: str) -> DataFrame:
    """``(artist,cluster)`` lines of cluster assignments."""
    df = clusters.cluster_assignments(spark, folder)
    return _export(spark, df, sink.assignment_line(F.col(ITEM), F.col("cluster_id")), "export_assignments_text")


EXPORT_ASSIGNMENTS_TEXT_SQL = (
    f"SELECT '(' || artist_name || ',' || coalesce(cluster_id, 'null') || ')' AS line FROM "
    f"({clusters.CLUSTER_ASSIGNMENTS_SQL})"
)


def export_rosters_text(spark: SparkSession, folder: str) -> DataFrame:
    """``(cluster,artist1,artist2,...)`` lines of cluster rosters."""
    df = clusters.cluster_rosters(spark, folder)
    return _export(spark, df, sink.roster_line(F.col("cluster_id"), F.col("items")), "export_rosters_text")


EXPORT_ROSTERS_TEXT_SQL = (
    f"SELECT '(' || cluster_id || ',' || array_to_string(items, ',') || ')' AS line FROM ({clusters.CLUSTER_ROSTERS_SQL})"
)
