"""Merging loads of log lines into a per-phone totals table.

The log lines are made up for the tests.
"""

from __future__ import annotations

import os

from linemill.operators import totals_table
from linemill.session import checkpointed

SCHEMA = "path string, offset long, line string"
A = "landing/flow/dt=2026-11-02/hr=01/a.log"
B = "landing/flow/dt=2026-11-03/hr=05/b.log"


def _load(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_loads_merge_once_and_repeats_change_nothing(spark, scratch):
    table = os.path.join(scratch, "totals")
    first = [(A, 0, "1\t136\t192.0.2.1\th\t1\t2\t200"), (A, 30, "2\t137\t192.0.2.1\t\t\t10\t0\t200"), (A, 60, "bad")]
    second = [(B, 0, "1\t136\t192.0.2.1\th\t5\t5\t404"), (B, 30, "1\t136\t192.0.2.1\th\t5\t5\t404")]
    assert totals_table.merge_load(spark, table, _load(spark, first))
    assert totals_table.merge_load(spark, table, _load(spark, second))
    assert not totals_table.merge_load(spark, table, _load(spark, second))
    # A load overlapping earlier ones adds only its new line.
    overlap = first[:1] + [(B, 60, "3\t+86137\t192.0.2.1\th\t0\t7\t500")]
    assert totals_table.merge_load(spark, table, _load(spark, overlap))
    got = sorted(tuple(r) for r in totals_table.read_totals(spark, table).collect())
    assert got == [("+86137", 0, 7, 7), ("136", 11, 12, 23), ("137", 10, 0, 10)]
    quarantined = spark.read.parquet(os.path.join(table, "_quarantine")).select("path", "offset", "line").collect()
    assert [tuple(r) for r in quarantined] == [(A, 60, "bad")]
    assert sorted(n for n in os.listdir(os.path.join(table, "_commits")) if not n.startswith(".")) == ["1", "2", "3"]


def test_a_small_load_rewrites_only_its_buckets(spark, scratch):
    table = os.path.join(scratch, "totals")
    many = [(A, 30 * k, f"{k}\t139{k:08d}\t192.0.2.1\th\t{k}\t1\t200") for k in range(200)]
    assert totals_table.merge_load(spark, table, _load(spark, many), buckets=8)
    assert totals_table.merge_load(spark, table, _load(spark, [(B, 0, "1\t13900000007\t192.0.2.1\th\t5\t5\t200")]))
    written = lambda version: [n for n in os.listdir(os.path.join(table, version)) if n.startswith("bucket=")]
    assert len(written("v=1")) == 8 and len(written("v=2")) == 1
    got = {r["phone"]: r["total_flow"] for r in totals_table.read_totals(spark, table).collect()}
    assert got == {f"139{k:08d}": k + 1 + 10 * (k == 7) for k in range(200)}


def test_the_text_of_valid_lines_is_not_kept(spark, scratch, monkeypatch):
    table, kept = os.path.join(scratch, "totals"), []
    monkeypatch.setattr(totals_table, "checkpointed", lambda df: kept.append(checkpointed(df)) or kept[-1])
    line = "1\t136\t192.0.2.1\th\t1\t2\t200"
    assert totals_table.merge_load(spark, table, _load(spark, [(A, 0, line), (A, 0, line), (A, 30, "bad")]))
    assert sorted((r.offset, r.valid, r.line) for r in kept[0].collect()) == [(0, True, None), (30, False, "bad")]


def test_lines_without_a_phone_day_or_offset_keep_their_place(spark, scratch):
    table = os.path.join(scratch, "totals")
    odd = [("nowhere.log", 0, "1\t\t192.0.2.1\th\t1\t2\t200"), (A, 0, None), (A, 0, None), (A, 5, ""), (A, None, "1\t136\t192.0.2.1\th\t1\t2\t200")]
    assert totals_table.merge_load(spark, table, _load(spark, odd + odd))
    # A line without an offset can't be told from a new one.
    assert totals_table.merge_load(spark, table, _load(spark, odd))
    got = sorted(tuple(r) for r in totals_table.read_totals(spark, table).collect())
    assert got == [("", 1, 2, 3), ("136", 2, 4, 6)]
    quarantined = spark.read.parquet(os.path.join(table, "_quarantine")).select("path", "offset", "line").collect()
    assert sorted(map(tuple, quarantined), key=str) == [(A, 0, None), (A, 5, "")]
