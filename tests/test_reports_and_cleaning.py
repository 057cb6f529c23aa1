"""Report, compaction and cleaning jobs on small inputs that are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

from linemill.operators import orders, smallfiles, words
from linemill.operators.ordering import add_total_before, number_rows
from linemill.operators.skew import broadcast_if_few
from linemill.plans import file_jobs, order_jobs, traffic_jobs, word_jobs, word_sql
from linemill.sources import text as text_source
from linemill.streaming import flows

from oracle import assert_same_rows


def _write(folder, files):
    for path, content in files.items():
        target = os.path.join(folder, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as out:
            out.write(content)


def _cleaned(content: bytes) -> tuple[str, bytes]:
    while content.startswith(b"\xef\xbb\xbf"):
        content = content[3:]
    try:
        encoding, text = "utf-8", content.decode("utf-8")
    except UnicodeDecodeError:
        encoding, text = "iso-8859-1", content.decode("iso-8859-1")
    text = re.sub("\r\n?", "\n", text)
    return encoding, (text if not text or text.endswith("\n") else text + "\n").encode("utf-8")


ODD_CONTENTS = [
    b"", b"\n", b"\r", b"\r\r\n\n", b"a", b"a\r\n", b"\xef\xbb\xbf", b"\xef\xbb\xbf\xef\xbb\xbfa\rb", b"caf\xe9\r\n\x85",
    b"\xef\xbb\xbfcaf\xe9", b"\xed\xa0\x80", b"\xc0\x80", b"\xf4\x90\x80\x80", b"\xf0\x9f\x98\x80\x00\x0b", b"a\xef\xbb\xbf", b"\xef\xbb",
    "﻿".encode() * 20_000 + b"x",
]


def test_clean_text_equals_a_plain_version_and_is_stable(spark):
    files = spark.createDataFrame([(str(k), bytearray(c)) for k, c in enumerate(ODD_CONTENTS)], "path string, content binary")
    clean = smallfiles.clean_text(files)
    for row in clean.collect():
        before = ODD_CONTENTS[int(row.path)]
        encoding, after = _cleaned(before)
        assert (row.encoding, bytes(row.content), row.changed) == (encoding, after, after != before), before
    assert smallfiles.clean_text(clean.select("path", "content")).filter("changed or encoding != 'utf-8'").isEmpty()


def test_clean_files_are_written_under_their_paths(spark, small_tables, scratch):
    output = os.path.join(scratch, "clean files")
    rows = file_jobs.small_file_clean_text_job(spark, small_tables, output).collect()
    given = {r.path: bytes(r.content) for r in spark.read.parquet(f"{small_tables}/small_files.parquet").collect()}
    assert {r.path for r in rows} == given.keys() and len(rows) == len(given)
    for row in rows:
        encoding, clean = _cleaned(given[row.path])
        with open(os.path.join(output, row.path), "rb") as written:
            assert written.read() == clean
        assert (row.encoding, row.changed, row.length) == (encoding, clean != given[row.path], len(clean))
        assert row.sha256 == hashlib.sha256(clean).hexdigest()
    with pytest.raises(FileExistsError):
        file_jobs.small_file_clean_text_job(spark, small_tables, output)


def test_files_are_never_written_outside_their_folder(spark, scratch):
    files = spark.createDataFrame([("a/../../b", bytearray(b"x"))], "path string, content binary")
    with pytest.raises(Exception, match="leaves the output folder"):
        from linemill.sources.files import write_whole_files

        write_whole_files(files, os.path.join(scratch, "out"))
    assert not os.path.exists(os.path.join(scratch, "b"))


def test_compaction_keeps_lines_in_order_and_second_deliveries_out(spark, scratch):
    many = b"".join(b"line %d\n" % k for k in range(3000))
    landed = {
        "dt=2026-11-02/hr=05/b.log": many,
        "dt=2026-11-02/hr=05/b-resent.log": many,
        "dt=2026-11-02/hr=05/a.log": b"\xef\xbb\xbfx\r\n\n\nx\r\n",
        "dt=2026-11-02/hr=05/c.log": b"line 0\n",
        "dt=2026-11-02/hr=04/z.log": many,
        "dt=2026-11-03/hr=05/a.log": b"\n",
        "nowhere.log": b"stray\n",
    }
    folder, output = os.path.join(scratch, "landing"), os.path.join(scratch, "hours")
    _write(folder, landed)
    got = {}
    for row in traffic_jobs.flow_log_compact_job(spark, folder, output).orderBy("hour", "position").collect():
        lines = got.setdefault(row.hour and row.hour.strftime("%d-%H"), [])
        lines.append(row.line)
        assert row.position == len(lines)
    text = many.decode().splitlines()
    assert got == {
        None: ["stray"],
        "02-04": text,
        "02-05": ["﻿x\r", "", "", "x\r", *text, "line 0"],
        "03-05": [""],
    }
    for hour in ("dt=2026-11-02/hr=05", "dt=2026-11-02/hr=04", "dt=none/hr=none"):
        assert len([name for name in os.listdir(os.path.join(output, hour)) if name.endswith(".txt")]) == 1
    assert sorted(os.listdir(os.path.join(folder, "dt=2026-11-02/hr=05"))) == ["a.log", "b-resent.log", "b.log", "c.log"]
    with pytest.raises(FileExistsError):
        traffic_jobs.flow_log_compact_job(spark, folder, output)


def test_compaction_reads_the_landed_lines_once(spark, scratch, monkeypatch):
    folder, lines = os.path.join(scratch, "landing"), b"".join(b"line %d\n" % k for k in range(100))
    _write(folder, {f"dt=2026-11-02/hr=05/{name}.log": lines for name in "abc"})
    read, plain = spark.sparkContext.accumulator(0), text_source._add_position

    def counted(batches):
        for batch in plain(batches):
            read.add(sum("/landing/" in uri for uri in batch.column("file_uri").to_pylist()))
            yield batch

    monkeypatch.setattr(text_source, "_add_position", counted)
    assert traffic_jobs.flow_log_compact_job(spark, folder).count() == 100
    assert read.value == 300


@pytest.mark.parametrize("most", [2, 3])
def test_only_few_rows_are_sent_to_every_task(spark, most):
    few = broadcast_if_few(spark.createDataFrame([(1,), (None,), (7,)], "id bigint"), most)
    assert ("broadcast" in few._jdf.queryExecution().logical().toString()) == (most == 3)
    assert [row.id for row in spark.range(3).join(few, "id", "left_anti").orderBy("id").collect()] == [0, 2]


def test_totals_before_a_position_across_slices(spark):
    numbered = number_rows(spark.range(50).select("id", (F.col("id") * 3 % 7).alias("v")), ["id"])
    rows = add_total_before(numbered, "v", "before", slice_rows=8).collect()
    assert {r.id: r.before for r in rows} == {i: sum(k * 3 % 7 for k in range(i)) for i in range(50)}


def test_revenue_classes_at_exact_shares(spark):
    sold = [("a", 1, 80.0), ("b", 1, 10.0), ("b", 2, 5.0), ("c", 2, 5.0), ("d", 3, 0.0), ("e", 3, -7.5), ("e", 3, 0.1)]
    records = spark.createDataFrame(sold, "product_id string, order_id long, price double")
    got = [(r.position, r.product_id, r.orders, float(r.revenue), r.abc_class) for r in orders.revenue_classes(records).collect()]
    assert sorted(got) == [(1, "a", 1, 80.0, "A"), (2, "b", 2, 15.0, "B"), (3, "c", 1, 5.0, "C"), (4, "d", 1, 0.0, "C"), (5, "e", 1, -7.4, "C")]
    assert orders.revenue_classes(records.filter("false")).isEmpty()


def test_report_lines_stand_in_order(spark, small_tables, scratch):
    output = os.path.join(scratch, "abc")
    order_jobs.product_abc_report_job(spark, small_tables, output)
    lines = [r.value.split("\t") for r in spark.read.text(output).collect()]
    assert [int(line[0]) for line in lines] == list(range(1, len(lines) + 1))


def test_collocations_of_words_with_tabs_and_repeated_spaces(spark, scratch):
    filler = [f"w{k} v{k}" for k in range(100)]
    folder = os.path.join(scratch, "texts")
    _write(folder, {"t.txt": "\n".join(["a\tb   c d"] * 5 + ["a b\tc"] * 5 + [" x "] * 9 + filler).encode()})
    rows = word_jobs.word_collocations_job(spark, folder).collect()
    assert {(r["first_word"], r["second_word"], r["count"]) for r in rows} == {("a\tb", "c", 5), ("c", "d", 5), ("a", "b\tc", 5)}
    assert {r["ratio"] for r in rows} == {115 * 5 / 25}
    assert words.collocations(spark.createDataFrame([], "line string")).isEmpty()


def test_collocations_match_expected_sql(spark, tables):
    lines = spark.read.parquet(f"{tables}/corpus_lines.parquet")
    assert assert_same_rows(words.collocations(lines), tables, word_sql.PAIRS_TEN_TIMES_ABOVE_CHANCE_SQL) > 0


def test_one_alert_for_each_phone_over_its_quota(spark, scratch):
    landing, table = os.path.join(scratch, "landing"), os.path.join(scratch, "alerts")
    opts = flows.StreamOptions(landing, os.path.join(scratch, "ckpt"), files_per_batch=1, available_now=True)
    line = lambda phone, up: f"1\t{phone}\t192.0.2.1\th\t{up}\t0\t200"
    drops = [
        [("p", 0, line("13600000001", 60)), ("p", 1, line("13600000002", 100)), ("p", 0, line("13600000001", 60))],
        [("p", 0, line("13600000001", 60)), ("p", 2, line("13600000001", 50)), ("p", 3, line("13600000003", 500))],
        [("p", 4, line("13600000001", 9)), ("p", 5, line("13600000003", 1)), ("p", 6, "bad")],
    ]
    seen = []
    for rows in drops:
        log = spark.createDataFrame([(*row, None) for row in rows], flows.FLOW_LOG_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(landing)
        flows.start_quota_alerts(spark, opts, table, quota=100).awaitTermination()
        seen.append(sorted(tuple(r) for r in flows.read_quota_alerts(spark, table).collect()))
    assert seen == [[], [("13600000001", 110), ("13600000003", 500)], [("13600000001", 110), ("13600000003", 500)]]
