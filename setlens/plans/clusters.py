"""Seed clusters: parsing the centers table, center signatures, assignment of
artists to their nearest center, rosters, sizes and recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setlens.functions.hashing import COMPAT
from setlens.operators import clustering
from setlens.operators.minhash import minhash_signatures
from setlens.plans import listening, sql
from setlens.sources.centers import center_members as _center_members
from setlens.sources.centers import parse_center_lines as _parse_center_lines
from setlens.sources.tables import read_table
from setlens.storage import stored

ITEM = listening.ITEM
MEMBER = listening.MEMBER


def parse_center_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``cluster_id, members``: one member list per cluster id, last line winning."""
    return _parse_center_lines(read_table(spark, folder, "center_lines"))


PARSE_CENTER_LINES_SQL = "SELECT * FROM " + sql.centers_sql("center_lines")


def center_members(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct (cluster, member user) pair."""
    return _center_members(parse_center_lines(spark, folder), MEMBER)


_CENTER_EDGES = f"(SELECT DISTINCT cluster_id, unnest(members) AS user_id FROM {sql.centers_sql('center_lines')})"
CENTER_MEMBERS_SQL = "SELECT * FROM " + _CENTER_EDGES


def center_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """One 20-slot signature per seed cluster over its member ids."""
    return clustering.center_signatures(parse_center_lines(spark, folder), COMPAT, MEMBER)


CENTER_SIGNATURES_SQL = "SELECT * FROM " + sql.signatures_sql(_CENTER_EDGES, "cluster_id", MEMBER)


def cluster_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Every artist's nearest seed cluster by estimated distance."""
    return clustering.assign_clusters(
        listening.artist_signatures(spark, folder), center_signatures(spark, folder), ITEM
    )


def center_distances_sql(edges: str) -> str:
    """Estimated distance of every artist of ``edges`` to every seed cluster."""
    return f"""(WITH s AS {sql.signatures_sql(edges, ITEM, MEMBER)},
 c AS {sql.signatures_sql(_CENTER_EDGES, 'cluster_id', MEMBER)}
 SELECT s.artist_name, c.cluster_id, 1 - {sql.equal_slots_sql('s.signature', 'c.signature')}::DOUBLE / 20 AS distance
 FROM s, c)"""


def assignments_sql(edges: str) -> str:
    """Nearest seed cluster of every artist of ``edges``, ties to the smallest id."""
    return f"""SELECT artist_name, cluster_id, distance FROM (SELECT *, row_number() OVER
 (PARTITION BY artist_name ORDER BY distance, cluster_id) AS r FROM {center_distances_sql(edges)}) WHERE r = 1"""


_CENTER_DISTANCES = center_distances_sql("listens")
CLUSTER_ASSIGNMENTS_SQL = assignments_sql("listens")


def artist_center_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distance from every artist to every seed cluster."""
    return clustering.center_distances(
        listening.artist_signatures(spark, folder), center_signatures(spark, folder), ITEM
    )


ARTIST_CENTER_DISTANCES_SQL = "SELECT * FROM " + _CENTER_DISTANCES


def cluster_rosters(spark: SparkSession, folder: str) -> DataFrame:
    """Each winning cluster's sorted artists."""
    return clustering.cluster_rosters(cluster_assignments(spark, folder), ITEM)


CLUSTER_ROSTERS_SQL = f"""SELECT cluster_id, list_sort(list(DISTINCT artist_name)) AS items
 FROM ({CLUSTER_ASSIGNMENTS_SQL}) WHERE cluster_id IS NOT NULL GROUP BY cluster_id"""


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Artists, plays and unmatched artists per winning cluster."""
    return clustering.cluster_sizes(
        cluster_assignments(spark, folder), listening.artist_play_counts(spark, folder), ITEM
    )


CLUSTER_SIZES_SQL = f"""SELECT a.cluster_id, count(*)::BIGINT AS n_artists, coalesce(sum(p.n), 0)::BIGINT AS n_plays,
 count(*) FILTER (WHERE a.distance = 1.0)::BIGINT AS n_unmatched
 FROM ({CLUSTER_ASSIGNMENTS_SQL}) a LEFT JOIN ({listening.ARTIST_PLAY_COUNTS_SQL}) p USING (artist_name)
 WHERE a.cluster_id IS NOT NULL GROUP BY a.cluster_id"""


def cluster_assignments_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Every artist's nearest seed cluster by exact Jaccard distance."""
    return clustering.assign_clusters_exact(
        listening.plays(spark, folder), ITEM, MEMBER, parse_center_lines(spark, folder)
    )


CLUSTER_ASSIGNMENTS_EXACT_SQL = f"""WITH e AS (SELECT DISTINCT artist_name, user_id FROM listens WHERE user_id IS NOT NULL),
 c AS {_CENTER_EDGES},
 na AS (SELECT artist_name, count(*) AS n FROM e GROUP BY 1),
 nc AS (SELECT cluster_id, count(*) AS n FROM c GROUP BY 1),
 d AS (SELECT na.artist_name, nc.cluster_id,
   1 - coalesce(x.k, 0)::DOUBLE / (na.n + nc.n - coalesce(x.k, 0))::DOUBLE AS distance
   FROM na CROSS JOIN nc LEFT JOIN (SELECT e.artist_name, c.cluster_id, count(*) AS k FROM e JOIN c USING (user_id)
   GROUP BY 1, 2) x ON x.artist_name = na.artist_name AND x.cluster_id = nc.cluster_id)
 SELECT artist_name, cluster_id, distance FROM (SELECT *, row_number() OVER
 (PARTITION BY artist_name ORDER BY distance, cluster_id) AS r FROM d) WHERE r = 1"""


def refine_seed_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The seed clusters moved to the middle of their artists until no artist changes cluster."""
    return clustering.refine_clusters(listening.artist_signatures(spark, folder), center_signatures(spark, folder), ITEM)


def recommend(plays: DataFrame, centers: DataFrame, k: int, n_plays: str | None = None) -> DataFrame:
    """Up to ``k`` artists per user of ``plays`` from the clusters of the artists they play.

    A candidate is an artist the user has not played, in a cluster of one the
    user has played. It scores the user's plays in that cluster; ties go to
    the more widely heard artist, then by name. Within a cluster only the
    ``k + p`` most widely heard artists can reach a user who played ``p`` of
    its artists. So a user asks for these ranks of the cluster one by one, which
    spreads a large cluster over all tasks. The rank filter uses the largest such
    bound as a literal, which lets Spark keep only that many artists per cluster
    in each task before the shuffle.

    A row of ``plays`` is one play, or as many as its column ``n_plays`` says. The
    plays are read once, and what later steps share is stored.
    """
    total = F.sum(n_plays) if n_plays else F.count(F.lit(1))
    user_artist = stored(plays.groupBy(MEMBER, ITEM).agg(total.alias("_plays")), "played-artists")
    signatures = minhash_signatures(user_artist, ITEM, MEMBER, COMPAT)
    assigned = clustering.assign_clusters(signatures, clustering.center_signatures(centers, COMPAT, MEMBER), ITEM)
    assigned = stored(assigned.where(F.col("cluster_id").isNotNull()).select(ITEM, "cluster_id"), "assigned-artists")
    listeners = user_artist.groupBy(ITEM).agg(F.count(F.lit(1)).alias("_pop"))
    user_cluster = stored(
        user_artist.join(assigned, ITEM)
        .groupBy(MEMBER, "cluster_id")
        .agg(F.sum("_plays").alias("score"), F.count(F.lit(1)).alias("_played")),
        "played-clusters",
    )
    bound = (user_cluster.agg(F.max("_played")).first()[0] or 0) + k
    by_pop = Window.partitionBy("cluster_id").orderBy(F.col("_pop").desc(), F.col(ITEM))
    ranked = (
        assigned.join(listeners, ITEM)
        .withColumn("_rank", F.row_number().over(by_pop))
        .where(F.col("_rank") <= F.lit(bound))
    )
    asked = user_cluster.withColumn("_rank", F.explode(F.sequence(F.lit(1), (F.col("_played") + k).cast("int"))))
    # Packed as files, these tables look small enough to send whole to every task, but they are not.
    played = user_artist.select(MEMBER, ITEM).hint("merge")
    cand = asked.join(ranked.hint("merge"), ["cluster_id", "_rank"]).join(played, [MEMBER, ITEM], "left_anti")
    w = Window.partitionBy(MEMBER).orderBy(F.col("score").desc(), F.col("_pop").desc(), F.col(ITEM))
    return (
        cand.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(MEMBER, F.col("rank").cast("int"), ITEM, "cluster_id", F.col("score").cast("bigint"))
    )


def recommend_from_clusters(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Up to ``k`` artists per user from the clusters of the artists they play."""
    return recommend(listening.plays(spark, folder), parse_center_lines(spark, folder), k)


def count_hits(plays: DataFrame, recommended: DataFrame, split_at: Column, k: int = 10) -> DataFrame:
    """How many ``recommended`` artists users went on to play, beside a list of the most widely heard ones.

    Plays before the time ``split_at`` are known. A row for each user with a known play and a
    new artist later on: ``n_new`` new artists, ``n_hits`` of them recommended, ``n_hits_popular``
    among the first ``k`` artists, by known listeners, that were new to the user.

    An artist of rank r is on that list if fewer than ``k`` of the r - 1 artists before it were new
    to the user. So the user's own artists decide it, and the lists are never written out.
    """
    known = plays.where(F.col("played_at") < split_at)
    heard = stored(known.select(MEMBER, ITEM).distinct(), "known-artists")
    later = plays.where(F.col("played_at") >= split_at).select(MEMBER, ITEM).distinct()
    new = later.join(heard, [MEMBER, ITEM], "left_anti").join(heard.select(MEMBER).distinct(), MEMBER, "left_semi")

    most = heard.groupBy(MEMBER).count().agg(F.max("count")).first()[0] or 0
    by_listeners = Window.orderBy(F.desc("_pop"), ITEM)
    popular = heard.groupBy(ITEM).agg(F.count(F.lit(1)).alias("_pop"))
    popular = popular.withColumn("_place", F.row_number().over(by_listeners)).where(F.col("_place") <= most + k).drop("_pop")
    both = new.withColumn("_new", F.lit(1)).unionByName(heard.withColumn("_new", F.lit(0))).join(popular, ITEM, "left")
    before = Window.partitionBy(MEMBER).orderBy(F.col("_place").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    known_before = F.coalesce(F.sum(1 - F.col("_new")).over(before), F.lit(0))
    listed = F.coalesce((F.col("_place") - known_before <= k).cast("int"), F.lit(0))
    placed = both.withColumn("_listed", listed).where("_new = 1")

    hits = recommended.select(MEMBER, ITEM, F.lit(1).alias("_hit"))
    return placed.join(hits, [MEMBER, ITEM], "left").groupBy(MEMBER).agg(
        F.count(F.lit(1)).alias("n_new"),
        F.coalesce(F.sum("_hit"), F.lit(0)).cast("bigint").alias("n_hits"),
        F.sum("_listed").cast("bigint").alias("n_hits_popular"),
    )


def backtest_recommendations(plays: DataFrame, centers: DataFrame, split_at: Column, k: int = 10) -> DataFrame:
    """:func:`count_hits` of the cluster recommendations made from the plays before ``split_at``.

    Both need only how often each user played an artist before and after that time, so the plays are read once.
    """
    known = F.col("played_at") < split_at
    counted = plays.groupBy(MEMBER, ITEM, known.alias("_known")).agg(
        F.min("played_at").alias("played_at"), F.count(F.lit(1)).alias("_n")
    )
    counted = stored(counted.drop("_known"), "counted-plays")
    return count_hits(counted, recommend(counted.where(known), centers, k, "_n"), split_at, k)


def recommendation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of the cluster recommendations of the end of 2025 in the plays that follow."""
    new_year = F.lit("2026-01-01T00:00:00Z").cast("timestamp")
    return backtest_recommendations(read_table(spark, folder, "listens"), parse_center_lines(spark, folder), new_year)
