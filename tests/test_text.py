"""Line, token, field and number-text rules."""

import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from setlens.functions.text import delimited_fields, shortest_double_text, space_tokens, text_lines
from setlens.operators.text import text_word_counts, vocabulary_size

HELLO = ["hello world", "this is a world wide text with many hello words", "hello hello hello", "hello hello", "hello"]


def one_col(spark, values, col="s"):
    return spark.createDataFrame([(v,) for v in values], f"{col} string")


def test_token_edge_cases(spark):
    cases = {"": [""], "  ": [], " a": ["", "a"], "a  b": ["a", "", "b"], "a b  ": ["a", "b"], "a\tb": ["a\tb"]}
    rows = one_col(spark, list(cases)).select("s", space_tokens(F.col("s")).alias("t")).collect()
    assert {r["s"]: list(r["t"]) for r in rows} == cases


def test_line_splitting(spark):
    cases = {
        "": [],
        "a": ["a"],
        "a\n": ["a"],
        "\n": [""],
        "a\n\nb": ["a", "", "b"],
        "a\r\nb\rc\n": ["a", "b", "c"],
        "a\n\r\n": ["a", ""],
        " x \t": [" x \t"],
    }
    rows = one_col(spark, list(cases)).select("s", text_lines(F.col("s")).alias("l")).collect()
    assert {r["s"]: list(r["l"]) for r in rows} == cases


def test_hello_word_counts(spark):
    counts = text_word_counts(one_col(spark, ["\n".join(HELLO)], "text"), "text")
    got = {r["word"]: r["n"] for r in counts.collect()}
    assert sum(got.values()) == 18 and len(got) == 10
    assert got["hello"] == 8 and got["world"] == 2
    assert vocabulary_size(counts).first()["n_words"] == 10


def test_comma_fields_keep_interior_empties(spark):
    rows = one_col(spark, ["a,,b,,", ",x", ",,"]).select("s", delimited_fields(F.col("s"), ",").alias("f")).collect()
    assert {r["s"]: list(r["f"]) for r in rows} == {"a,,b,,": ["a", "", "b"], ",x": ["", "x"], ",,": []}


def java_double(d: float) -> str:
    if d == 0:
        return "0.0"
    if 1e-3 <= abs(d) < 1e7:
        s = repr(d)
        return s if "." in s else s + ".0"
    sign, digits, exp = decimal.Decimal(repr(d)).normalize().as_tuple()
    ds = "".join(map(str, digits))
    mant = ds[0] + "." + (ds[1:] or "0")
    return ("-" if sign else "") + mant + "E" + str(len(ds) - 1 + exp)


def test_shortest_double_text_examples(spark):
    values = [0.0, 1.0, 0.8, 0.05, 0.8055555555555556, 1 - 9 / 47, 1e-4, 0.00012345, 1e23, 2.0**-44, 123.456, 1e7, 0.001]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    for r in df.select("d", shortest_double_text(F.col("d")).alias("s")).collect():
        assert r["s"] == java_double(r["d"]), r["d"]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=1), min_size=1, max_size=30))
def test_shortest_double_text_round_trips(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d double")
    for r in df.select("d", shortest_double_text(F.col("d")).alias("s")).collect():
        assert float(r["s"]) == r["d"] and len(r["s"]) <= len(java_double(r["d"])) + 0
