"""Key/value text scans, concatenation per key and the command line, on invented rows."""

from __future__ import annotations

import os

from linemill.__main__ import available_jobs, main
from linemill.operators.words import concat_per_key
from linemill.sources.text import scan_key_value_text


def test_key_value_scan_with_tab_separator(spark, scratch):
    os.makedirs(os.path.join(scratch, "kv"))
    with open(os.path.join(scratch, "kv", "part"), "w", encoding="utf-8") as fh:
        fh.write("a\tb c\nnokey\n\tlead\nx\ty\tz\n")
    got = sorted((r["offset"], r["key"], r["value"]) for r in scan_key_value_text(spark, os.path.join(scratch, "kv"), "\t").collect())
    assert got == [(0, "a", "b c"), (6, "nokey", ""), (12, "", "lead"), (18, "x", "y\tz")]


def test_concat_per_key_sorts_and_keeps_duplicates(spark):
    df = spark.createDataFrame([("k", "b"), ("k", "a"), ("k", "b"), ("j", None), ("j", "z")], "key string, v string")
    got = dict(tuple(r) for r in concat_per_key(df, "key", "v").collect())
    assert got == {"k": "a b b", "j": "z"}
    trailing = dict(tuple(r) for r in concat_per_key(df, "key", "v", trailing=True).collect())
    assert trailing == {"k": "a b b ", "j": "z "}


def test_command_line_lists_every_job(capsys):
    jobs = available_jobs()
    assert {"flow_sum_job", "word_count_job", "common_friends_job", "small_file_pack_job"} <= set(jobs)
    assert main(["list"]) == 0
    assert "flow_sum_job" in capsys.readouterr().out


def test_command_line_runs_a_job_into_parquet(spark, small_tables, scratch):
    out = os.path.join(scratch, "lists")
    assert main(["run", "friend_lists", small_tables, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["person", "friends", "n_friends"]
    assert written.count() == spark.read.parquet(f"{small_tables}/friend_edges.parquet").select("person").distinct().count()
