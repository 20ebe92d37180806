"""Column expressions on small hand-made rows, including the awkward ones."""

from __future__ import annotations

import unicodedata

import pytest

from streamlens.functions import (
    name_match_form,
    name_value_label,
    nfc_lower,
    report_entry,
    split_tokens,
    whitespace_tokens,
)

SPLIT_CASES = [
    ("a,,b", ",", ["a", "", "b"]),
    (",a", ",", ["", "a"]),
    ("a,b,,", ",", ["a", "b"]),
    ("", ",", [""]),
    (",,", ",", []),
    ("a,\n", ",", ["a", "\n"]),
    ("a, b", ",", ["a", " b"]),
    ("a b a", " ", ["a", "b", "a"]),
    ("  lead", " ", ["", "", "lead"]),
    ("trail  ", " ", ["trail"]),
    ("   ", " ", []),
    ("tab\tin word", " ", ["tab\tin", "word"]),
    ("x\r\n", " ", ["x\r\n"]),
]


@pytest.mark.parametrize("line,sep,tokens", SPLIT_CASES)
def test_split_tokens_follows_string_split(spark, line, sep, tokens):
    got = spark.createDataFrame([(line,)], "line string").select(split_tokens("line", sep).alias("t")).first().t
    assert got == tokens


def test_split_tokens_null_line(spark):
    assert spark.createDataFrame([(None,)], "line string").select(split_tokens("line").alias("t")).first().t is None


INT_CASES = [
    ("1", 1),
    ("+6", 6),
    ("-4", -4),
    ("-007", -7),
    ("2147483647", 2147483647),
    ("-2147483648", -2147483648),
    ("0000000000000000000012", 12),
    (" 7", None),
    ("7\n", None),
    ("7.0", None),
    ("1e3", None),
    ("0x1F", None),
    ("NaN", None),
    ("12,000", None),
    ("", None),
    ("x", None),
    ("2147483648", None),
    ("-2147483649", None),
    ("99999999999999999999999", None),
    ("７", None),  # full-width digit seven
    ("٧", None),  # Arabic-Indic digit seven
    ("+", None),
    (None, None),
]


def test_whitespace_tokens(spark):
    line = "  Hello\tworld again　end \n"
    got = spark.createDataFrame([(line,)], "line string").select(whitespace_tokens("line").alias("t")).first().t
    assert got == ["Hello", "world", "again", "end"]


def test_nfc_lower_joins_composed_and_decomposed(spark):
    composed = "Café"
    decomposed = unicodedata.normalize("NFD", composed)
    rows = spark.createDataFrame([(composed,), (decomposed,), ("CAFÉ",), (None,)], "w string")
    got = [r.f for r in rows.select(nfc_lower("w").alias("f")).collect()]
    assert got[:3] == ["café"] * 3
    assert got[3] is None


def test_name_match_form(spark):
    # Made-up names for the test.
    rows = spark.createDataFrame([("  Pilo\t",), ("PILO",), ("pilo",), (" Ren\u00e9 ",), ("RENE\u0301",)], "n string")
    got = [r.f for r in rows.select(name_match_form("n").alias("f")).collect()]
    assert got[:3] == ["pilo"] * 3
    assert got[3] == got[4] == "rené"


def test_report_entry_and_label(spark):
    # Made-up names and ages for the test.
    df = spark.createDataFrame([(1, "b", 2, "Pilo", 18), (2, "a", 1, None, None)], "r int, w string, n bigint, name string, age int")
    out = df.select(report_entry("r", "w", "n").alias("e"), name_value_label("name", "age").alias("l")).collect()
    assert out[0].e == " rank: 1 name: b freq: 2\n"
    assert out[0].l == "Pilo,18"
    assert out[1].l == "null,null"
