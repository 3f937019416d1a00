"""File-to-file jobs: text layouts, quarantine, existing folders, absent targets."""

import pytest

from setlens.operators.sets import TargetNotFound
from setlens.plans import raw_logs
from setlens.plans.comments import run_word_count_job
from setlens.storage import new_run_dir, path_exists

# made-up log lines for the test, some deliberately malformed
LINES = [
    "u1\t2024\tid\tA, the (band)",
    "u2\t2024\tid\tA, the (band)",
    "u1\t2024\tid\tA, the (band)",
    "u2\t2024\tid\tB\tt",
    "u3\t2024\tid",
    "",
]


def lines_df(spark):
    return spark.createDataFrame([("f1", i + 1, s) for i, s in enumerate(LINES)], "file_name string, line_no long, line string")


def read_text(spark, path):
    return sorted(r[0] for r in spark.read.text(path).collect())


def test_listener_set_and_signature_jobs(spark):
    run = raw_logs.run_listener_set_job(spark, lines_df(spark), new_run_dir(spark, "test_set_job"))
    assert read_text(spark, run.outputs["text"]) == ["(A, the (band),[u1, u2])", "(B,[u2])"]
    run = raw_logs.run_signature_job(spark, lines_df(spark), new_run_dir(spark, "test_sig_job"))
    line = [l for l in read_text(spark, run.outputs["text"]) if l.startswith("(B, ")][0]
    assert line.count(", ") == 20 and line.endswith(")")


def test_exact_job_writes_distances(spark):
    run = raw_logs.run_similar_exact_job(spark, lines_df(spark), new_run_dir(spark, "test_exact_job"), "B")
    assert read_text(spark, run.outputs["text"]) == ["(A, the (band),0.5)", "(B,0.0)"]


def test_absent_target_writes_nothing(spark):
    out = new_run_dir(spark, "test_absent")
    with pytest.raises(TargetNotFound):
        raw_logs.run_similar_exact_job(spark, lines_df(spark), out, "Nobody")
    with pytest.raises(TargetNotFound):
        raw_logs.run_similar_minhash_job(spark, lines_df(spark), out, "Nobody")
    assert not path_exists(spark, out)


def test_cluster_job_reuses_one_assignment(spark):
    centers = spark.createDataFrame([(1, "id,users"), (2, "k1,u1"), (3, "k2,u9")], "line_no long, line string")
    run = raw_logs.run_cluster_job(spark, lines_df(spark), centers, new_run_dir(spark, "test_cluster_job"))
    assert read_text(spark, run.outputs["assignments_text"]) == ["(A, the (band),k1)", "(B,k1)"]
    assert read_text(spark, run.outputs["rosters_text"]) == ["(k1,A, the (band),B)"]


def test_word_count_job_reports_vocabulary(spark):
    # made-up comment bodies for the test
    texts = spark.createDataFrame([("hello world\nhello",), (" hi  ",)], "body string")
    run = run_word_count_job(spark, texts, "body", new_run_dir(spark, "test_wc_job"))
    assert read_text(spark, run.outputs["text"]) == ["(,1)", "(hello,2)", "(hi,1)", "(world,1)"]
    counts = {r["word"]: r["n"] for r in run.result.collect()}
    assert counts == {"hello": 2, "world": 1, "": 1, "hi": 1}
    assert run.notes["vocabulary_size"] == 4
