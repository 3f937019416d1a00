"""Queries over the parsed play log (``listens``).

An artist name is the item and a user id the member. Names are compared
exactly: variants in case, spacing or Unicode form are different artists, and
artists sharing a name share one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlens.functions.hashing import COMPAT, wide_family
from setlens.operators import counts, minhash, sets, similarity
from setlens.plans import sql
from setlens.sources.tables import read_table

ITEM = "artist_name"
MEMBER = "user_id"
TARGET_ARTIST = "Ilse Varnholt"
TARGET_USER = "user_000002"
EXACT_LIMIT = 0.85
MINHASH_LIMIT = 0.65
HEAD_FRACTION = 0.05
PAIR_FRACTION = 0.01
PAIR_MAX_DISTANCE = 0.5
WIDE_SLOTS = 128


def listens(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listens")


def plays(spark: SparkSession, folder: str) -> DataFrame:
    """The (artist, user) columns of the log, repeats kept."""
    return listens(spark, folder).select(ITEM, MEMBER)


def listen_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Every play as an (artist, user) edge; rows missing either are dropped."""
    return plays(spark, folder).where(F.col(ITEM).isNotNull() & F.col(MEMBER).isNotNull())


LISTEN_EDGES_SQL = "SELECT artist_name, user_id FROM listens WHERE artist_name IS NOT NULL AND user_id IS NOT NULL"


def artist_play_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per artist name, repeats, resubmissions and late rows included."""
    return counts.event_counts(plays(spark, folder), ITEM)


ARTIST_PLAY_COUNTS_SQL = "SELECT artist_name, count(*)::BIGINT AS n FROM listens GROUP BY artist_name"


def matching_play_total(spark: SparkSession, folder: str, text: str = TARGET_ARTIST) -> DataFrame:
    """Plays of all artists whose name contains ``text``."""
    return counts.matching_event_total(plays(spark, folder), ITEM, text)


MATCHING_PLAY_TOTAL_SQL = (
    "SELECT count(*)::BIGINT AS n FROM listens WHERE contains(artist_name, 'Ilse Varnholt')"
)


def artist_listener_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Each artist's distinct users, sorted."""
    return sets.member_sets(plays(spark, folder), ITEM, MEMBER, "users")


ARTIST_LISTENER_SETS_SQL = (
    "SELECT artist_name, list_sort(list(DISTINCT user_id)) AS users FROM listens "
    "WHERE user_id IS NOT NULL GROUP BY artist_name"
)


def artist_listener_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users and plays per artist."""
    return counts.listener_counts(plays(spark, folder), ITEM, MEMBER)


ARTIST_LISTENER_COUNTS_SQL = (
    "SELECT artist_name, count(DISTINCT user_id)::BIGINT AS n_users, count(*)::BIGINT AS n_plays "
    "FROM listens GROUP BY artist_name"
)


def listener_overlap_to_target(spark: SparkSession, folder: str, target: str = TARGET_ARTIST) -> DataFrame:
    """Common and union listener counts and exact distance to the target."""
    return sets.overlap_to_target(plays(spark, folder), ITEM, MEMBER, target)


LISTENER_OVERLAP_TO_TARGET_SQL = "SELECT * FROM " + sql.overlap_sql("listens", ITEM, MEMBER, TARGET_ARTIST)


def jaccard_to_target(spark: SparkSession, folder: str, target: str = TARGET_ARTIST) -> DataFrame:
    """Exact listener-set distance from every artist to the target."""
    return sets.jaccard_to_target(plays(spark, folder), ITEM, MEMBER, target)


JACCARD_TO_TARGET_SQL = "SELECT artist_name, distance FROM " + sql.overlap_sql("listens", ITEM, MEMBER, TARGET_ARTIST)


def similar_artists_exact(spark: SparkSession, folder: str, target: str = TARGET_ARTIST) -> DataFrame:
    """Artists strictly closer than 0.85 to the target by exact distance."""
    return sets.within_distance(jaccard_to_target(spark, folder, target), EXACT_LIMIT)


SIMILAR_ARTISTS_EXACT_SQL = JACCARD_TO_TARGET_SQL + f" WHERE distance < {EXACT_LIMIT}"


def user_jaccard_to_target(spark: SparkSession, folder: str, target: str = TARGET_USER) -> DataFrame:
    """Roles swapped: each user's set of artists against one user's set."""
    return sets.jaccard_to_target(plays(spark, folder), MEMBER, ITEM, target)


USER_JACCARD_TO_TARGET_SQL = "SELECT user_id, distance FROM " + sql.overlap_sql("listens", MEMBER, ITEM, TARGET_USER)


def user_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 slot values of every distinct user id."""
    return minhash.member_hashes(plays(spark, folder), MEMBER, COMPAT, "hashes")


USER_HASHES_SQL = "SELECT m AS user_id, hashes FROM " + sql.hashed_members_sql("listens", MEMBER)


def artist_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Each artist's 20-slot signature over its users."""
    return minhash.minhash_signatures(plays(spark, folder), ITEM, MEMBER, COMPAT)


ARTIST_SIGNATURES_SQL = "SELECT * FROM " + sql.signatures_sql("listens", ITEM, MEMBER)


def signatures_from_listener_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Signatures of the stored listener sets; equal to :func:`artist_signatures`."""
    return minhash.signatures_from_sets(artist_listener_sets(spark, folder), ITEM, "users", COMPAT)


SIGNATURES_FROM_LISTENER_SETS_SQL = ARTIST_SIGNATURES_SQL


def _target_signatures(edges: DataFrame, item: str, member: str, target: str, family=COMPAT) -> DataFrame:
    """Signatures of the target's rows only, read with the filter pushed to the scan."""
    return minhash.minhash_signatures(edges.where(F.col(item) == F.lit(target)), item, member, family)


def minhash_distance_to_target(spark: SparkSession, folder: str, target: str = TARGET_ARTIST) -> DataFrame:
    """Estimated distance 1 - equal slots / 20 from every artist to the target."""
    return similarity.signature_distance_to_target(
        artist_signatures(spark, folder), ITEM, target, target_signatures=_target_signatures(plays(spark, folder), ITEM, MEMBER, target)
    )


MINHASH_DISTANCE_TO_TARGET_SQL = "SELECT * FROM " + sql.minhash_to_target_sql("listens", ITEM, MEMBER, TARGET_ARTIST)


def similar_artists_minhash(spark: SparkSession, folder: str, target: str = TARGET_ARTIST) -> DataFrame:
    """Artists strictly closer than 0.65 by estimated distance."""
    return sets.within_distance(minhash_distance_to_target(spark, folder, target), MINHASH_LIMIT)


SIMILAR_ARTISTS_MINHASH_SQL = MINHASH_DISTANCE_TO_TARGET_SQL + f" WHERE distance < {MINHASH_LIMIT}"


def user_minhash_distance_to_target(spark: SparkSession, folder: str, target: str = TARGET_USER) -> DataFrame:
    """Roles swapped: users' artist-name signatures against one user's."""
    sigs = minhash.minhash_signatures(plays(spark, folder), MEMBER, ITEM, COMPAT)
    return similarity.signature_distance_to_target(
        sigs, MEMBER, target, target_signatures=_target_signatures(plays(spark, folder), MEMBER, ITEM, target)
    )


USER_MINHASH_DISTANCE_TO_TARGET_SQL = "SELECT * FROM " + sql.minhash_to_target_sql("listens", MEMBER, ITEM, TARGET_USER)


def minhash_error_to_target(spark: SparkSession, folder: str, target: str = TARGET_ARTIST) -> DataFrame:
    """Exact and estimated distance side by side, and their difference."""
    exact = jaccard_to_target(spark, folder, target).withColumnRenamed("distance", "exact")
    est = minhash_distance_to_target(spark, folder, target).withColumnRenamed("distance", "estimate")
    return exact.join(est, ITEM).select(ITEM, "exact", "estimate", (F.col("estimate") - F.col("exact")).alias("error"))


MINHASH_ERROR_TO_TARGET_SQL = f"""SELECT x.artist_name, x.distance AS exact, m.distance AS estimate,
 m.distance - x.distance AS error FROM ({JACCARD_TO_TARGET_SQL}) x JOIN ({MINHASH_DISTANCE_TO_TARGET_SQL}) m
 USING (artist_name)"""


def user_hash_collision_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of users whose 20 slot values are all equal."""
    return minhash.hash_collision_groups(user_hashes(spark, folder), MEMBER)


USER_HASH_COLLISION_GROUPS_SQL = f"""SELECT hashes, count(*)::BIGINT AS n_users, list_sort(list(user_id)) AS users
 FROM ({USER_HASHES_SQL}) GROUP BY hashes HAVING count(*) >= 2"""


def head_pair_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distance for every pair of artists each heard by 5% of users."""
    return similarity.head_pair_overlaps(plays(spark, folder), ITEM, MEMBER, HEAD_FRACTION)


_HEADS_SQL = """(WITH e AS (SELECT DISTINCT artist_name, user_id FROM listens WHERE user_id IS NOT NULL),
 u AS (SELECT count(DISTINCT user_id) AS nu FROM e)
 SELECT artist_name, count(*) AS n FROM e, u GROUP BY artist_name, nu HAVING count(*) * 20 >= nu)"""

HEAD_PAIR_JACCARD_SQL = f"""WITH h AS {_HEADS_SQL},
 e AS (SELECT DISTINCT artist_name, user_id FROM listens WHERE user_id IS NOT NULL),
 c AS (SELECT a.artist_name AS artist_a, b.artist_name AS artist_b, count(*) AS c FROM e a JOIN e b
   ON a.user_id = b.user_id AND a.artist_name < b.artist_name
   WHERE a.artist_name IN (SELECT artist_name FROM h) AND b.artist_name IN (SELECT artist_name FROM h) GROUP BY 1, 2)
 SELECT ha.artist_name AS artist_a, hb.artist_name AS artist_b, coalesce(c.c, 0)::BIGINT AS n_common,
   (ha.n + hb.n - coalesce(c.c, 0))::BIGINT AS n_union,
   1 - coalesce(c.c, 0)::DOUBLE / (ha.n + hb.n - coalesce(c.c, 0))::DOUBLE AS distance
 FROM h ha JOIN h hb ON ha.artist_name < hb.artist_name
 LEFT JOIN c ON c.artist_a = ha.artist_name AND c.artist_b = hb.artist_name"""


def head_pair_minhash_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distance for every pair of artists each heard by 5% of users."""
    return similarity.head_pair_signature_distances(
        plays(spark, folder), ITEM, MEMBER, artist_signatures(spark, folder), HEAD_FRACTION
    )


HEAD_PAIR_MINHASH_DISTANCE_SQL = f"""WITH h AS {_HEADS_SQL}, s AS {sql.signatures_sql('listens', ITEM, MEMBER)},
 hs AS (SELECT s.* FROM s JOIN h USING (artist_name))
 SELECT a.artist_name AS artist_a, b.artist_name AS artist_b,
   1 - {sql.equal_slots_sql('a.signature', 'b.signature')}::DOUBLE / 20 AS distance
 FROM hs a JOIN hs b ON a.artist_name < b.artist_name"""


def top_similar_artists(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other artists of each artist heard by 5% of users."""
    return similarity.top_neighbors(plays(spark, folder), ITEM, MEMBER, HEAD_FRACTION, 5)


TOP_SIMILAR_ARTISTS_SQL = f"""WITH h AS {_HEADS_SQL},
 e AS (SELECT DISTINCT artist_name, user_id FROM listens WHERE user_id IS NOT NULL),
 n AS (SELECT artist_name, count(*) AS n FROM e GROUP BY 1),
 c AS (SELECT a.artist_name AS src, b.artist_name AS neighbor, count(*) AS c FROM e a JOIN e b
   ON a.user_id = b.user_id AND a.artist_name <> b.artist_name
   WHERE a.artist_name IN (SELECT artist_name FROM h) GROUP BY 1, 2),
 d AS (SELECT c.src, c.neighbor, 1 - c.c::DOUBLE / (h.n + n.n - c.c)::DOUBLE AS distance
   FROM c JOIN h ON h.artist_name = c.src JOIN n ON n.artist_name = c.neighbor),
 r AS (SELECT *, row_number() OVER (PARTITION BY src ORDER BY distance, neighbor) AS rank FROM d)
 SELECT src AS artist_name, rank::INTEGER AS rank, neighbor, distance FROM r WHERE rank <= 5"""


def all_pairs_similar_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of artists within distance 0.5, found with LSH and verified exactly."""
    return similarity.similar_pairs(
        plays(spark, folder), ITEM, MEMBER, PAIR_MAX_DISTANCE, PAIR_FRACTION, min_members=2
    )


def artist_signatures_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Each artist's 128-slot signature from independent 64-bit hashes."""
    return minhash.minhash_signatures(plays(spark, folder), ITEM, MEMBER, wide_family(WIDE_SLOTS))


def similar_artists_wide(spark: SparkSession, folder: str, target: str = TARGET_ARTIST) -> DataFrame:
    """Estimated distance to the target with a 128-slot 64-bit family."""
    family = wide_family(WIDE_SLOTS)
    sigs = minhash.minhash_signatures(plays(spark, folder), ITEM, MEMBER, family)
    return similarity.signature_distance_to_target(
        sigs, ITEM, target, target_signatures=_target_signatures(plays(spark, folder), ITEM, MEMBER, target, family)
    )
