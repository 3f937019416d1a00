"""Reading raw files: play logs, center files and the incremental loader."""

import os
import tempfile

from setlens.sources.centers import read_centers


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_centers_from_file(spark):
    root = tempfile.mkdtemp(prefix="centers-")
    write(os.path.join(root, "centers.csv"), "id,users\nc1,u1\n\nc2,u2,,\nc1,u3\n")
    got = {r["cluster_id"]: list(r["members"]) for r in read_centers(spark, root).collect()}
    assert got == {"c1": ["u3"], "c2": ["u2"]}


def test_missing_centers_file_fails_on_read(spark):
    import pytest
    from pyspark.errors import AnalysisException

    missing = os.path.join(tempfile.mkdtemp(prefix="centers-"), "absent.csv")
    with pytest.raises(AnalysisException):
        read_centers(spark, missing).collect()
