"""Queries and jobs over raw tab-separated log lines (``listen_lines``).

Each row of ``listen_lines`` is one line of a delivered file. Lines are parsed
with the rules of :mod:`setlens.sources.play_log`; a rejected line is counted
nowhere and kept in a quarantine table. Repeated lines and files delivered
twice count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlens.functions.hashing import COMPAT
from setlens.operators import clustering, counts, minhash, sets, similarity
from setlens.plans import clusters as clusters_sql
from setlens.plans import listening, sql
from setlens.plans.jobs import JobRun, read_rejects, report, save, split_play_lines
from setlens.sinks import text as sink
from setlens.sources.centers import parse_center_lines
from setlens.sources.play_log import parse_play_lines
from setlens.sources.tables import read_table
from setlens.storage import new_run_dir

ITEM = listening.ITEM
MEMBER = listening.MEMBER


def listen_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listen_lines").select("file_name", "line_no", "line")


def parse_listen_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines as ``file_name, line_no, user_id, artist_name``."""
    return parse_play_lines(listen_lines(spark, folder)).accepted


PARSE_LISTEN_LINES_SQL = "SELECT * FROM " + sql.accepted_plays_sql("listen_lines")


def listen_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with fewer than four fields once trailing empty fields are dropped."""
    return parse_play_lines(listen_lines(spark, folder)).rejected


LISTEN_LINE_REJECTS_SQL = (
    "SELECT file_name, line_no, line FROM " + sql.parsed_lines_sql("listen_lines") + " WHERE len(f) < 4"
)


def raw_plays(spark: SparkSession, folder: str) -> DataFrame:
    return parse_listen_lines(spark, folder).select(ITEM, MEMBER)


def merged_listener_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Per artist, the union of its users in the parsed log and the raw files."""
    both = listening.plays(spark, folder).unionByName(raw_plays(spark, folder))
    return sets.member_sets(both, ITEM, MEMBER, "users")


MERGED_LISTENER_SETS_SQL = f"""SELECT artist_name, list_sort(list(DISTINCT user_id)) AS users FROM
 (SELECT artist_name, user_id FROM listens UNION ALL SELECT artist_name, user_id FROM {sql.accepted_plays_sql('listen_lines')})
 WHERE user_id IS NOT NULL GROUP BY artist_name"""


def merged_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Slot-wise minimum of the signatures from both sources."""
    a = listening.artist_signatures(spark, folder)
    b = minhash.minhash_signatures(raw_plays(spark, folder), ITEM, MEMBER, COMPAT)
    return minhash.merge_signatures([a, b], ITEM)


_BOTH_EDGES = f"(SELECT artist_name, user_id FROM listens UNION ALL SELECT artist_name, user_id FROM {sql.accepted_plays_sql('listen_lines')})"
MERGED_SIGNATURES_SQL = "SELECT * FROM " + sql.signatures_sql(_BOTH_EDGES, ITEM, MEMBER)


# ---------------------------------------------------------------- jobs


def run_play_count_job(spark: SparkSession, lines: DataFrame, out: str) -> JobRun:
    """Plays per artist from raw lines; writes ``(artist,n)`` text lines."""
    accepted, rejects = split_play_lines(spark, lines, out)
    result = save(counts.event_counts(accepted, ITEM), f"{out}/result")
    text = sink.write_lines(result, sink.count_line(F.col(ITEM), F.col("n")), f"{out}/text")
    return JobRun(out, result, {"text": text, "rejects": rejects})


def artist_play_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_play_count_job(spark, listen_lines(spark, folder), new_run_dir(spark, "artist_play_count_job")).result


ARTIST_PLAY_COUNT_JOB_SQL = f"SELECT artist_name, count(*)::BIGINT AS n FROM {sql.accepted_plays_sql('listen_lines')} GROUP BY 1"


def run_listener_set_job(spark: SparkSession, lines: DataFrame, out: str) -> JobRun:
    """Each artist's sorted distinct users; writes ``(artist,[u1, u2])`` lines."""
    accepted, rejects = split_play_lines(spark, lines, out)
    result = save(sets.member_sets(accepted, ITEM, MEMBER, "users"), f"{out}/result")
    text = sink.write_lines(result, sink.set_line(F.col(ITEM), F.col("users")), f"{out}/text")
    return JobRun(out, result, {"text": text, "rejects": rejects})


def artist_listener_set_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_listener_set_job(spark, listen_lines(spark, folder), new_run_dir(spark, "artist_listener_set_job")).result


ARTIST_LISTENER_SET_JOB_SQL = (
    f"SELECT artist_name, list_sort(list(DISTINCT user_id)) AS users FROM {sql.accepted_plays_sql('listen_lines')} GROUP BY 1"
)


def _require_target_line(lines: DataFrame, target: str) -> None:
    """Fail before writing anything when no accepted line names the target."""
    candidates = lines.where(F.col("line").contains(target))
    if parse_play_lines(candidates).accepted.where(F.col(ITEM) == target).limit(1).count() == 0:
        raise sets.TargetNotFound(f"target {target!r} has no accepted line")


def run_similar_exact_job(
    spark: SparkSession, lines: DataFrame, out: str, target: str, limit: float = listening.EXACT_LIMIT
) -> JobRun:
    """Artists within exact distance ``limit`` of ``target``; writes ``(artist,distance)``."""
    _require_target_line(lines, target)
    accepted, rejects = split_play_lines(spark, lines, out)
    found = sets.within_distance(sets.jaccard_to_target(accepted, ITEM, MEMBER, target), limit)
    result = save(found, f"{out}/result")
    text = sink.write_lines(result, sink.distance_line(F.col(ITEM), F.col("distance")), f"{out}/text")
    return JobRun(out, result, {"text": text, "rejects": rejects})


def similar_artist_exact_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_similar_exact_job(
        spark, listen_lines(spark, folder), new_run_dir(spark, "similar_artist_exact_job"), listening.TARGET_ARTIST
    ).result


SIMILAR_ARTIST_EXACT_JOB_SQL = (
    "SELECT artist_name, distance FROM "
    + sql.overlap_sql(sql.accepted_plays_sql("listen_lines"), ITEM, MEMBER, listening.TARGET_ARTIST)
    + f" WHERE distance < {listening.EXACT_LIMIT}"
)


def run_signature_job(spark: SparkSession, lines: DataFrame, out: str) -> JobRun:
    """Each artist's 20-slot signature; writes ``(artist, s0, ..., s19)`` lines."""
    accepted, rejects = split_play_lines(spark, lines, out)
    result = save(minhash.minhash_signatures(accepted, ITEM, MEMBER, COMPAT), f"{out}/result")
    text = sink.write_lines(result, sink.signature_line(F.col(ITEM), F.col("signature")), f"{out}/text")
    return JobRun(out, result, {"text": text, "rejects": rejects})


def artist_signature_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_signature_job(spark, listen_lines(spark, folder), new_run_dir(spark, "artist_signature_job")).result


ARTIST_SIGNATURE_JOB_SQL = "SELECT * FROM " + sql.signatures_sql(sql.accepted_plays_sql("listen_lines"), ITEM, MEMBER)


def run_similar_minhash_job(
    spark: SparkSession, lines: DataFrame, out: str, target: str, limit: float = listening.MINHASH_LIMIT
) -> JobRun:
    """Artists within estimated distance ``limit``; writes ``(artist,distance)``."""
    _require_target_line(lines, target)
    accepted, rejects = split_play_lines(spark, lines, out)
    sigs = save(minhash.minhash_signatures(accepted, ITEM, MEMBER, COMPAT), f"{out}/signatures")
    found = sets.within_distance(similarity.signature_distance_to_target(sigs, ITEM, target), limit)
    result = save(found, f"{out}/result")
    text = sink.write_lines(result, sink.distance_line(F.col(ITEM), F.col("distance")), f"{out}/text")
    return JobRun(out, result, {"text": text, "rejects": rejects, "signatures": f"{out}/signatures"})


def similar_artist_minhash_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_similar_minhash_job(
        spark, listen_lines(spark, folder), new_run_dir(spark, "similar_artist_minhash_job"), listening.TARGET_ARTIST
    ).result


SIMILAR_ARTIST_MINHASH_JOB_SQL = (
    "SELECT * FROM "
    + sql.minhash_to_target_sql(sql.accepted_plays_sql("listen_lines"), ITEM, MEMBER, listening.TARGET_ARTIST)
    + f" WHERE distance < {listening.MINHASH_LIMIT}"
)


def run_cluster_job(spark: SparkSession, lines: DataFrame, center_lines: DataFrame, out: str) -> JobRun:
    """Assign every artist to its nearest seed cluster, then list each cluster.

    The assignment is computed once and stored; the ``(artist,cluster)`` and
    ``(cluster,a1,a2,...)`` exports both read the stored table.
    """
    accepted, rejects = split_play_lines(spark, lines, out)
    sigs = save(minhash.minhash_signatures(accepted, ITEM, MEMBER, COMPAT), f"{out}/signatures")
    centers = parse_center_lines(center_lines)
    assigned = save(
        clustering.assign_clusters(sigs, clustering.center_signatures(centers, COMPAT), ITEM), f"{out}/assignments"
    )
    rosters = save(clustering.cluster_rosters(assigned, ITEM), f"{out}/rosters")
    a_text = sink.write_lines(assigned, sink.assignment_line(F.col(ITEM), F.col("cluster_id")), f"{out}/assignments_text")
    r_text = sink.write_lines(rosters, sink.roster_line(F.col("cluster_id"), F.col("items")), f"{out}/rosters_text")
    report("cluster job", folder=out)
    return JobRun(
        out,
        assigned,
        {"assignments_text": a_text, "rosters_text": r_text, "rejects": rejects, "rosters": f"{out}/rosters"},
    )


def artist_cluster_assignment_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_cluster_job(
        spark,
        listen_lines(spark, folder),
        read_table(spark, folder, "center_lines"),
        new_run_dir(spark, "artist_cluster_assignment_job"),
    ).result


ARTIST_CLUSTER_ASSIGNMENT_JOB_SQL = clusters_sql.assignments_sql(sql.accepted_plays_sql("listen_lines"))


def cluster_roster_job(spark: SparkSession, folder: str) -> DataFrame:
    run = run_cluster_job(
        spark,
        listen_lines(spark, folder),
        read_table(spark, folder, "center_lines"),
        new_run_dir(spark, "cluster_roster_job"),
    )
    return spark.read.parquet(run.outputs["rosters"])


CLUSTER_ROSTER_JOB_SQL = f"""SELECT cluster_id, list_sort(list(DISTINCT artist_name)) AS items
 FROM ({ARTIST_CLUSTER_ASSIGNMENT_JOB_SQL}) WHERE cluster_id IS NOT NULL GROUP BY cluster_id"""


def quarantine(spark: SparkSession, run: JobRun) -> DataFrame:
    """The rejected lines of a job run."""
    return read_rejects(spark, run.outputs["rejects"])
