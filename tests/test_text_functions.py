"""Splitting, key/value cuts, line breaking and UTF-8 decoding on invented rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from linemill.functions.text import key_before_space, space_tokens, split_fields, text_lines, utf8_text, value_after_space


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "line, expected",
    [
        ("a b ", ["a", "b"]),
        (" a", ["", "a"]),
        ("a  b", ["a", "", "b"]),
        ("", [""]),
        ("   ", []),
        ("a\tb", ["a\tb"]),
        ("a \r", ["a", "\r"]),
        ("  x  y   ", ["", "", "x", "", "y"]),
    ],
)
def test_space_tokens_keep_leading_and_inner_empties(spark, line, expected):
    assert _one(spark, space_tokens, line) == expected


def test_tab_split_drops_trailing_empty_fields(spark):
    assert _one(spark, lambda c: split_fields(c, "\t"), "1\tp\t\t\t5\t0\t200\t") == ["1", "p", "", "", "5", "0", "200"]
    assert _one(spark, lambda c: split_fields(c, "\t"), "\t\t") == []
    assert _one(spark, lambda c: split_fields(c, "\t"), None) is None


@pytest.mark.parametrize(
    "line, key, value",
    [("red fox runs", "red", "fox runs"), ("a", "a", ""), (" a", "", "a"), ("", "", ""), ("k\tv w", "k\tv", "w")],
)
def test_key_value_split_at_first_space(spark, line, key, value):
    assert _one(spark, key_before_space, line) == key
    assert _one(spark, value_after_space, line) == value


@pytest.mark.parametrize(
    "text, lines",
    [
        ("a\nb", ["a", "b"]),
        ("a\r\nb\r\n", ["a", "b"]),
        ("a\rb\r", ["a", "b"]),
        ("", []),
        ("\n", [""]),
        ("a\n\nb", ["a", "", "b"]),
        ("a\r\r\nb", ["a", "", "b"]),
    ],
)
def test_text_lines_cut_at_lf_crlf_and_lone_cr(spark, text, lines):
    assert _one(spark, text_lines, text) == lines


# Made-up byte strings for the test; most are deliberately malformed UTF-8.
@pytest.mark.parametrize(
    "raw",
    [
        b"plain ascii",
        b"\xef\xbb\xbfbom kept",
        b"a\xe2\x82b",  # truncated three-byte sequence
        b"\xf0\x9f\x98",  # truncated four-byte sequence at the end
        b"\xc0\x80\xed\xa0\x80",  # overlong form and a surrogate
        b"caf\xe9 latin-1",
        b"\xff\xfe\x00",
    ],
)
def test_utf8_decoding_matches_maximal_subpart_replacement(spark, raw):
    assert _one(spark, utf8_text, bytearray(raw), "binary") == raw.decode("utf-8", "replace")


def _java_split(line: str) -> list[str]:
    if line == "":
        return [""]
    stripped = re.sub(" +$", "", line)
    return [] if stripped == "" else stripped.split(" ")


def test_tokens_match_brute_force_on_corpus(spark, small_tables):
    lines = spark.read.parquet(f"{small_tables}/corpus_lines.parquet").select("line", space_tokens("line").alias("t"))
    for row in lines.collect():
        assert row["t"] == _java_split(row["line"])
