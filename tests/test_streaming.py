"""Streaming jobs fed in drops, stopped and restarted from their checkpoints.

The log lines and text lines are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linemill.streaming import flows, packs, tables, texts
from linemill.operators import smallfiles
from linemill.sources.files import file_digests

LOG_DROPS = [
    [
        ("landing/flow/dt=2026-11-02/hr=00/c-1.log", 0, "1\t13600000001\t192.0.2.1\th\t10\t20\t200", None),
        ("landing/flow/dt=2026-11-02/hr=00/c-1.log", 30, "2\t13700000002\t192.0.2.1\t\t\t1\t2\t200\r", None),
        ("landing/flow/dt=2026-11-02/hr=00/c-1.log", 60, "bad line", None),
    ],
    [
        ("landing/flow/dt=2026-11-02/hr=00/c-1.log", 0, "1\t13600000001\t192.0.2.1\th\t10\t20\t200", None),
        ("landing/flow/dt=2026-11-02/hr=00/c-1.log", 60, "bad line", None),
        ("landing/flow/dt=2026-11-01/hr=23/c-9.log", 0, "1\t13600000001\t192.0.2.1\th\t5\t5\t404", None),
    ],
    [
        ("landing/flow/dt=2026-11-01/hr=23/c-9-resent.log", 0, "1\t13600000001\t192.0.2.1\th\t5\t5\t404", None),
        ("landing/flow/dt=2026-11-02/hr=01/c-2.log", 0, "1\t+8613600000001\t192.0.2.1\th\t7\t0\t500", None),
    ],
]


def _land(spark, landing, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def _run(queries):
    for q in queries:
        q.awaitTermination()


@pytest.mark.parametrize("horizon", [None, "7 days"])
def test_flow_streams_count_each_line_once_across_restarts(spark, scratch, horizon):
    landing = os.path.join(scratch, "landing")
    opts = flows.StreamOptions(
        landing=landing,
        checkpoint=os.path.join(scratch, "ckpt"),
        files_per_batch=1,
        available_now=True,
        dedup_horizon=horizon,
    )
    totals, quarantine, hourly, top, typed, typed_q, totals2, totals_q = (
        os.path.join(scratch, n) for n in ("totals", "q", "hourly", "top", "typed", "typed_q", "totals2", "totals_q")
    )
    schema = flows.FLOW_LOG_SCHEMA

    def start():
        return [
            flows.start_phone_totals(spark, opts, totals),
            flows.start_quarantine(spark, opts, quarantine),
            flows.start_hourly_totals(spark, opts, hourly),
            flows.start_top_phones(spark, opts, top, n=2),
            flows.start_log_ingest(spark, opts, typed, typed_q),
            flows.start_phone_totals(
                spark,
                flows.StreamOptions(
                    landing=landing,
                    checkpoint=os.path.join(scratch, "ckpt2"),
                    files_per_batch=1,
                    available_now=True,
                    dedup_horizon=horizon,
                ),
                totals2,
                totals_q,
            ),
        ]

    _land(spark, landing, LOG_DROPS[0], schema)
    _run(start())
    for drop in LOG_DROPS[1:]:
        _land(spark, landing, drop, schema)
    _run(start())

    got = sorted(tuple(r) for r in flows.read_phone_totals(spark, totals).collect())
    assert got == [("+8613600000001", 7, 0, 7), ("13600000001", 20, 30, 50), ("13700000002", 1, 2, 3)]
    assert [tuple(r) for r in flows.read_quarantine(spark, quarantine).collect()] == [
        ("landing/flow/dt=2026-11-02/hr=00/c-1.log", 60, "bad line")
    ]
    assert sorted(tuple(r) for r in flows.read_phone_totals(spark, totals2).collect()) == got
    assert [tuple(r) for r in flows.read_quarantine(spark, totals_q).collect()] == [
        ("landing/flow/dt=2026-11-02/hr=00/c-1.log", 60, "bad line")
    ]
    assert flows.read_typed_lines(spark, typed).count() == 5
    assert [tuple(r) for r in flows.read_quarantine(spark, typed_q).collect()] == [
        ("landing/flow/dt=2026-11-02/hr=00/c-1.log", 60, "bad line")
    ]
    hours = {
        (r["hour"].strftime("%d %H"), r["route"]): (r["lines"], r["total_flow"])
        for r in flows.read_hourly_totals(spark, hourly).collect()
    }
    assert hours == {("01 23", 0): (2, 20), ("02 00", 0): (1, 30), ("02 00", 1): (1, 3), ("02 01", 4): (1, 7)}
    assert [(r["position"], r["phone"]) for r in flows.read_top_phones(spark, top).orderBy("position").collect()] == [
        (1, "13600000001"),
        (2, "+8613600000001"),
    ]


def test_word_count_stream_resumes(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "counts", "ckpt"))
    schema = texts.TEXT_LINES_SCHEMA
    _land(spark, landing, [("f", 0, "a b  a"), ("f", 7, "")], schema)
    _run([texts.start_word_counts(spark, landing, out, ckpt, files_per_batch=1, available_now=True)])
    _land(spark, landing, [("g", 0, " b")], schema)
    _land(spark, landing, [("g", 3, "   ")], schema)
    _run([texts.start_word_counts(spark, landing, out, ckpt, files_per_batch=1, available_now=True)])
    got = dict(tuple(r) for r in texts.read_word_counts(spark, out).collect())
    assert got == {"a": 2, "b": 2, "": 3}


def test_pack_stream_packs_each_file_once(spark, scratch):
    landing, pack, ckpt = (os.path.join(scratch, n) for n in ("landing", "pack", "ckpt"))
    schema = packs.SMALL_FILES_SCHEMA
    ts = F.lit("2026-11-01 00:00:00").cast("timestamp")
    rows1 = [("inbox/a.txt", bytearray(b"x")), ("inbox/empty", bytearray(b""))]
    rows2 = [("inbox/b.txt", bytearray(b"y\r\n")), ("inbox/a.txt", bytearray(b"x"))]
    for rows in (rows1,):
        spark.createDataFrame(rows, "path string, content binary").select("path", ts.alias("modified_at"), "content").coalesce(
            1
        ).write.mode("append").parquet(landing)
    _run([packs.start_packing(spark, landing, pack, ckpt, files_per_batch=1, available_now=True)])
    spark.createDataFrame(rows2, "path string, content binary").select("path", ts.alias("modified_at"), "content").coalesce(
        1
    ).write.mode("append").parquet(landing)
    _run([packs.start_packing(spark, landing, pack, ckpt, files_per_batch=1, available_now=True)])
    got = sorted((r["path"], r["length"]) for r in file_digests(smallfiles.read_pack(spark, pack)).collect())
    assert got == [("inbox/a.txt", 1), ("inbox/b.txt", 3), ("inbox/empty", 0)]
    assert schema.fieldNames() == ["path", "modified_at", "content"]


def test_batch_tables_write_each_batch_once_and_ignore_unfinished_attempts(spark, scratch):
    from pyspark.sql import types as T

    from linemill.streaming import tables

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    table = os.path.join(scratch, "t")
    tables.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], schema), table, 0)
    tables.write_batch(spark.createDataFrame([("a", 2)], schema), table, 1)
    # A replay of batch 1 with other rows is ignored: the batch is committed.
    tables.write_batch(spark.createDataFrame([("a", 99)], schema), table, 1)
    # An attempt that never reached its commit marker is never read.
    spark.createDataFrame([("z", 5)], schema).withColumn("batch_id", F.lit(2).cast("long")).write.parquet(
        os.path.join(table, "batch_id=2", "attempt=unfinished")
    )
    assert sorted(tuple(r) for r in tables.read_latest(spark, table, ["k"], schema).collect()) == [("a", 2), ("b", 1)]
    assert tables.read_appended(spark, table, schema).count() == 3
    assert [tuple(r) for r in tables.read_last_batch(spark, table, schema).collect()] == [("a", 2)]
    assert sorted(tuple(r) for r in tables.read_batch_before(spark, table, 1, schema).collect()) == [("a", 1), ("b", 1)]


def test_replayed_batch_runs_but_writes_nothing(spark, scratch):
    """State of a batch that was committed just before a crash is only rebuilt by running it."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(5)
    for _ in range(2):
        tables.write_batch(rows.mapInArrow(count, rows.schema), scratch, 7)
    assert seen.value == 10
    assert tables.read_appended(spark, scratch, rows.schema).count() == 5


def test_keyed_table_is_read_from_its_last_snapshot_and_later_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "SNAPSHOT_EVERY", 3)
    schema = "k string, v bigint"
    rows = [[("a", 0), (None, 0)], [("b", 1)], [("a", 2)], [("c", 3)], [("b", 4)], [(None, 5)], [("a", 6)]]
    expected = {}
    for batch_id, changed in enumerate(rows):
        for _ in range(2):  # every batch is replayed once
            tables.write_batch(spark.createDataFrame(changed, schema), scratch, batch_id, ["k"])
        expected |= dict(changed)
        current = tables.read_latest(spark, scratch, ["k"], spark.createDataFrame([], schema).schema)
        assert dict(tuple(r) for r in current.collect()) == expected
    # Of seven batches, the snapshot after the sixth and the seventh are read.
    assert len({os.path.dirname(f) for f in current.inputFiles()}) == 2
