"""Scalar functions against plain-Python statements of the same rules, on edge inputs."""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordflow.functions import (
    equals_ignore_case,
    is_int32_text,
    join_delimited,
    normalize_key,
    parse_int,
    split_delimited,
    words,
)


def classic_split(text: str) -> list[str]:
    """The one-argument String.split rule: split at every comma, drop trailing empty fields."""
    if text == "":
        return [""]
    parts = text.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _eval(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_split_delimited_edges(spark):
    cases = ["a,,b,,", ",,,", "", ",a", "a", "a,b", ",", "a,,", "x.y,z"]
    got = _eval(spark, cases, lambda c: split_delimited(c, ","))
    assert got == [classic_split(c) for c in cases]
    assert _eval(spark, [None], lambda c: split_delimited(c, ",")) == [None]


def test_split_delimited_regex_character_is_literal(spark):
    assert _eval(spark, ["a.b..", "a|b"], lambda c: split_delimited(c, ".")) == [["a", "b"], ["a|b"]]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="a,\n ", max_size=6), min_size=1, max_size=25))
def test_split_delimited_matches_rule(spark, texts):
    assert _eval(spark, texts, lambda c: split_delimited(c, ",")) == [classic_split(t) for t in texts]


def test_parse_int_strict_text(spark):
    cases = ["1", "+1", "-7", " 1", "1.0", "two", "2147483647", "2147483648", "-2147483648", "", None, "007"]
    got = _eval(spark, cases, lambda c: parse_int(c))
    assert got == [1, 1, -7, None, None, None, 2147483647, None, -2147483648, None, None, 7]
    assert _eval(spark, ["2147483648"], lambda c: is_int32_text(c)) == [False]
    assert _eval(spark, ["9223372036854775807"], lambda c: parse_int(c, bits=64)) == [9223372036854775807]


def test_parse_int_strict_mode_fails(spark):
    import pytest

    df = spark.createDataFrame([("x1",)], "s string")
    with pytest.raises(Exception):
        df.select(parse_int("s", strict=True)).collect()


def test_equals_ignore_case_and_normalize(spark):
    assert _eval(spark, ["VANGUARD", " Vanguard", None], lambda c: equals_ignore_case(c, "Vanguard")) == [True, False, None]
    assert _eval(spark, ["  Marauders \t", "NEUTRAL"], normalize_key) == ["marauders", "neutral"]


def test_words(spark):
    assert _eval(spark, ["  Race  Car, rusty ", "", "   "], words) == [["Race", "Car,", "rusty"], [], []]


def python_csv_fields(line: str) -> list:
    """Python's csv reader, empty fields as None: the rule for well-formed lines."""
    row = next(csv.reader(io.StringIO(line)))
    return [None if v == "" else v for v in row]


def test_values_are_joined_and_quoted(spark):
    df = spark.createDataFrame([(["a", None, 'say "hi"', ""],), ([],), (None,)], "v array<string>")
    rows = df.select(join_delimited("v"), join_delimited("v", ";", null_text="-"), join_delimited("v", quote_char='"')).collect()
    assert [tuple(r) for r in rows] == [('a,,say "hi",', 'a;-;say "hi";', '"a","","say ""hi""",""'), ("", "", ""), (None, None, None)]
