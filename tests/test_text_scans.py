"""Text scans and jobs over folders of text files, on files written by the tests."""

from __future__ import annotations

import os

import pytest

from linemill.plans import order_jobs, traffic_jobs, word_jobs
from linemill.sources import text
from linemill.sources.text import below_folder, scan_text_files


def _write(folder: str, name: str, content: bytes) -> None:
    os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
    with open(os.path.join(folder, name), "wb") as file:
        file.write(content)


def _expected(name: str, content: bytes) -> list[tuple[str, int, str]]:
    lines, offset = [], 0
    for line in content.removesuffix(b"\n").split(b"\n"):
        lines.append((name, offset, line.decode()))
        offset += len(line) + 1
    return lines


@pytest.mark.parametrize("split_bytes", ["40", "134217728"])
@pytest.mark.parametrize("broadcast_limit", [0, 200_000])
def test_byte_order_marks_stay_and_offsets_count_them(spark, scratch, monkeypatch, split_bytes, broadcast_limit):
    monkeypatch.setattr(text, "SPLITS_BROADCAST_LIMIT", broadcast_limit)
    mark = "\ufeff".encode()
    files = {  # made up for the test
        "a/marked.txt": mark + b"first\n\nthird line\r\n" + b"some more words\n" * 12,
        "a/marked-open.txt": mark + b"first\n" + "naïve end".encode(),
        "plain.txt": b"one\ntwo\n" + b"x" * 100 + b"\nlast",
        "inner mark+.txt": b"\n" + mark + b"second\n",
        "marked-empty-line.txt": mark + b"\nnext\n",
    }
    for name, content in files.items():
        _write(scratch, name, content)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        found = sorted((r["path"], r["offset"], r["line"]) for r in scan_text_files(spark, scratch).collect())
        lines = sorted((r["path"], r["line"]) for r in scan_text_files(spark, scratch, with_offset=False).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = sorted(row for name, content in files.items() for row in _expected(name, content))
    assert found == expected
    assert lines == sorted((path, line) for path, _, line in expected)


def test_paths_below_a_folder_that_repeats_its_parent_or_is_a_bucket(spark):
    uris = spark.createDataFrame([("s3a://logs/logs/a.txt", "/logs/"), ("s3a://logs/a/b.txt", "/"), ("file:/x/x/c", "/x/")], "u string, f string")
    found = [uris.filter(uris.f == f).select(below_folder(uris.u, f)).first()[0] for f in ("/logs/", "/", "/x/")]
    assert found == ["a.txt", "a/b.txt", "x/c"]


def test_word_that_starts_with_a_mark_is_counted_and_returned(spark, scratch):
    _write(scratch, "marked.txt", "\ufeffword word \ufeffword\n".encode())
    counts = {r["word"]: r["count"] for r in word_jobs.word_count_job(spark, scratch).collect()}
    assert counts == {"word": 1, "\ufeffword": 2}


@pytest.mark.parametrize(
    "table, job",
    [
        ("flow_log", traffic_jobs.flow_sum_job),
        ("order_lines", order_jobs.order_max_price_job),
        ("corpus_lines", word_jobs.word_count_job),
    ],
)
def test_jobs_give_the_same_from_text_files_as_from_the_table(spark, small_tables, scratch, table, job):
    lines = spark.read.parquet(f"{small_tables}/{table}.parquet").select("path", "offset", "line").distinct()
    # Landed files as folders of text: one part file holds the lines of a file.
    lines.repartition(4, "path").sortWithinPartitions("path", "offset").select("path", "line").write.partitionBy("path").option(
        "lineSep", "\n"
    ).text(f"{scratch}/files")
    assert sorted(job(spark, f"{scratch}/files").collect()) == sorted(job(spark, small_tables).collect())


def test_written_lines_keep_a_leading_byte_order_mark(spark, scratch):
    # Made up for the test: a phone that starts with the mark, alone in its output file.
    _write(scratch, "summary.txt", "bad\n\ufeff136\t1\t2\t3\n".encode())
    lines = traffic_jobs.delimited_text_sink(spark, scratch)
    assert [r[0] for r in lines.collect()] == ["\ufeff136\t1\t2\t3"]
