"""Tokenizing follows Java's String.split(" ") exactly."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions.text import java_split_tokens, normalized_tokens, split_line_breaks


def java_split(s: str) -> list[str]:
    """Java String.split(" ") with limit 0: trailing empty strings removed,
    except that an empty input gives one empty string."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


GOLDEN = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("A a a,", ["A", "a", "a,"]),
    ("你好 世界", ["你好", "世界"]),
    ("x　y z\r", ["x　y", "z\r"]),
]


def test_golden_tokens(spark):
    df = spark.createDataFrame([(v,) for v, _ in GOLDEN] + [(None,)], "value string")
    got = [r.t for r in df.select(java_split_tokens("value").alias("t")).collect()]
    assert got[:-1] == [t for _, t in GOLDEN]
    assert got[-1] is None


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="a \t\n　", max_size=6), min_size=1, max_size=20))
def test_split_matches_java(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [r.t for r in df.select(java_split_tokens("value").alias("t")).collect()]
    assert got == [java_split(v) for v in values]


def test_line_breaks(spark):
    cases = [("a\nb", ["a", "b"]), ("a\r\nb\r", ["a", "b"]), ("a\n\nb\n", ["a", "", "b"]),
             ("", []), ("\n", [""]), ("a\rb", ["a", "b"])]
    df = spark.createDataFrame([(v,) for v, _ in cases], "value string")
    got = [r.t for r in df.select(split_line_breaks("value").alias("t")).collect()]
    assert got == [t for _, t in cases]


def test_normalized(spark):
    # "é" composed and decomposed, case, punctuation and odd white space.
    df = spark.createDataFrame([("Caf\u00e9 CAFE\u0301!\t(hello),\u3000--",)], "value string")
    got = df.select(normalized_tokens("value").alias("t")).first().t
    assert got == ["café", "café", "hello"]
