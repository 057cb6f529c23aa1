"""Written outputs (order inside files, one folder per route, refusing an
existing output) and laws between jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linemill.operators import words
from linemill.plans import traffic_jobs, word_jobs
from linemill.sources.text import scan_text_files


def _lines_in_written_order(folder):
    out = []
    for root, _, files in sorted(os.walk(folder)):
        for name in sorted(files):
            if name.startswith(("_", ".")):
                continue
            with open(os.path.join(root, name), "rb") as fh:
                out.extend((os.path.relpath(root, folder), line) for line in fh.read().decode("utf-8").split("\n")[:-1])
    return out


def test_summary_is_written_in_phone_byte_order(spark, small_tables, scratch):
    out = os.path.join(scratch, "sum")
    rows = traffic_jobs.flow_sum_job(spark, small_tables, output=out).collect()
    lines = [line for _, line in _lines_in_written_order(out)]
    phones = [line.split("\t")[0] for line in lines]
    assert len(lines) == len(rows)
    assert phones == sorted(phones, key=lambda p: p.encode("utf-8"))
    assert os.path.isdir(out + "_quarantine")


def test_routed_outputs_hold_their_rows_in_order(spark, small_tables, scratch):
    out = os.path.join(scratch, "routed")
    rows = traffic_jobs.flow_sort_routed_job(spark, small_tables, output=out).collect()
    written = _lines_in_written_order(out)
    by_route = {}
    for folder, line in written:
        by_route.setdefault(folder, []).append(line)
    for r in {r["route"] for r in rows}:
        expected = [
            "\t".join(str(x) for x in (r2["phone"], r2["up_flow"], r2["down_flow"], r2["total_flow"]))
            for r2 in sorted((x for x in rows if x["route"] == r), key=lambda x: x["position"])
        ]
        assert by_route[f"route={r}"] == expected
    assert set(by_route) == {f"route={r}" for r in {r["route"] for r in rows}}


def test_existing_output_is_refused(spark, small_tables, scratch):
    out = os.path.join(scratch, "taken")
    os.makedirs(out)
    with pytest.raises(Exception):
        word_jobs.word_count_job(spark, small_tables, output=out)


def test_word_counts_agree_across_plans_and_partitionings(spark, tables):
    lines = spark.read.parquet(f"{tables}/corpus_lines.parquet")
    plain = sorted(tuple(r) for r in words.word_count(lines).collect())
    combined = sorted(tuple(r) for r in words.word_count_combined(lines, ["path"]).collect())
    batched = sorted(tuple(r) for r in words.word_count_combined(words.line_batches(lines, 3), ["path", "batch_id"]).collect())
    batched7 = sorted(tuple(r) for r in words.word_count_combined(words.line_batches(lines, 7), ["path", "batch_id"]).collect())
    spread = sorted(tuple(r) for r in words.word_count(lines.repartition(13)).collect())
    assert plain == combined == batched == batched7 == spread


def test_routes_add_up_to_plain_totals(spark, small_tables):
    plain = sorted(tuple(r) for r in traffic_jobs.flow_sum_job(spark, small_tables).collect())
    routed = traffic_jobs.flow_sum_routed_job(spark, small_tables)
    assert sorted(tuple(r) for r in routed.drop("route").collect()) == plain


def test_summary_text_reads_back_as_parsed_rows(spark, small_tables):
    written = traffic_jobs.delimited_text_sink(spark, small_tables)
    parsed = traffic_jobs.flow_summary_parse(spark, small_tables)
    assert written.count() == parsed.count()


def test_text_scan_recovers_offsets_across_many_splits(spark, scratch):
    # Made-up text with multi-byte characters, CRLF and empty lines.
    lines = ["héllo wörld", "", "line\r", "亚" * 50, "end"] * 400
    body = "\n".join(lines)
    os.makedirs(os.path.join(scratch, "docs"))
    with open(os.path.join(scratch, "docs", "a b.txt"), "w", encoding="utf-8") as fh:
        fh.write(body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = sorted((r["offset"], r["line"]) for r in scan_text_files(spark, os.path.join(scratch, "docs")).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want, pos = [], 0
    for line in lines:
        want.append((pos, line))
        pos += len(line.encode("utf-8")) + 1
    assert got == want
    paths = {r["path"] for r in scan_text_files(spark, os.path.join(scratch, "docs"), with_offset=False).collect()}
    assert paths == {"a b.txt"}


def test_line_numbers_restart_per_file_and_span_buckets(spark):
    rows = [("f1", i * 10) for i in range(11)] + [("f2", i * 7) for i in range(2)]
    df = spark.createDataFrame(rows, "path string, offset long")
    got = sorted(tuple(r) for r in words.line_numbers(df, bucket_bytes=32).select("path", "offset", "line_no").collect())
    want = sorted([("f1", i * 10, i) for i in range(11)] + [("f2", i * 7, i) for i in range(2)])
    assert got == want
    batches = [r["batch_id"] for r in words.line_batches(df.filter(F.col("path") == "f1"), 3).orderBy("offset").collect()]
    assert batches == [0, 0, 0, 1, 1, 1, 2, 2, 2, 3, 3]


def test_duplicate_text_files_need_identical_lines_at_identical_offsets(spark):
    # Made-up files: b and d copy a, c has a's lines in another order, e is a prefix of a.
    a = [(0, "x y"), (4, "z"), (6, "")]
    rows = [("a", o, l) for o, l in a] + [("b", o, l) for o, l in a] + [("d", o, l) for o, l in a]
    rows += [("c", 0, "z"), ("c", 2, "x y"), ("c", 6, "")]
    rows += [("e", 0, "x y"), ("e", 4, "z")]
    df = spark.createDataFrame(rows, "path string, offset long, line string")
    got = sorted(tuple(r) for r in words.duplicate_files(df).collect())
    assert got == [("b", "a", 3, 7), ("d", "a", 3, 7)]


def test_sorted_summary_files_follow_positions(spark, small_tables, scratch):
    out = os.path.join(scratch, "sorted")
    rows = sorted(traffic_jobs.flow_sort_job(spark, small_tables, output=out).collect(), key=lambda r: r["position"])
    written = [line for _, line in _lines_in_written_order(out)]
    assert written == ["\t".join(str(r[c]) for c in ("phone", "up_flow", "down_flow", "total_flow")) for r in rows]


def test_order_and_word_outputs_are_written_in_key_order(spark, small_tables, scratch):
    from linemill.plans import order_jobs

    out = os.path.join(scratch, "orders")
    order_jobs.order_max_price_job(spark, small_tables, output=out).count()
    ids = [int(line.split("\t")[0]) for _, line in _lines_in_written_order(out)]
    assert ids == sorted(ids) and len(ids) == len(set(ids))
    out = os.path.join(scratch, "words")
    word_jobs.word_count_job(spark, small_tables, output=out).count()
    words_written = [line.rsplit("\t", 1)[0] for _, line in _lines_in_written_order(out)]
    assert words_written == sorted(words_written, key=lambda w: w.encode("utf-8"))
