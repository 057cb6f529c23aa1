"""Edge rules on invented rows: ties, cuts, nulls, repeated rows and empty routes.

All lines, phones, orders and people here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linemill.operators import graph, orders, traffic
from linemill.operators.ordering import number_rows, top_n
from linemill.plans import file_jobs
from linemill.sources.delimited import write_delimited_text, write_routed_text


def _summary(spark, lines):
    rows = [("export/s", i * 10, line) for i, line in enumerate(lines)]
    return traffic.summary_records(spark.createDataFrame(rows, "path string, offset long, line string"))


def test_equal_totals_keep_every_row_in_phone_then_upload_order(spark):
    recs = _summary(spark, ["b\t10\t30", "a\t30\t10", "a\t20\t20", "c\t1\t1", "a\t30\t10"])
    ranked = number_rows(recs.select(*traffic.TOTALS_COLUMNS), traffic.summary_order()).orderBy("position").collect()
    assert [(r["position"], r["phone"], r["up_flow"]) for r in ranked] == [
        (1, "a", 20), (2, "a", 30), (3, "a", 30), (4, "b", 10), (5, "c", 1)]


def test_top_n_settles_a_tie_at_the_cut_and_returns_all_when_n_is_large(spark):
    recs = _summary(spark, ["z\t5\t5", "y\t5\t5", "x\t1\t1"]).select(*traffic.TOTALS_COLUMNS)
    assert [r["phone"] for r in top_n(recs, traffic.summary_order(), 1).collect()] == ["y"]
    assert top_n(recs, traffic.summary_order(), 10).count() == 3


def test_orders_tied_at_the_top_price_give_one_row(spark):
    lines = ["0000007\tp-b\t9.5", "0000007\tp-a\t9.50", "0000007\tp-c\t1", "0000008\tq\t-2"]
    rows = [("orders/f", i * 20, line) for i, line in enumerate(lines)]
    recs = orders.order_records(spark.createDataFrame(rows, "path string, offset long, line string"))
    assert sorted(tuple(r) for r in orders.max_price_per_order(recs).collect()) == [(7, 9.5), (8, -2.0)]
    assert sorted(tuple(r) for r in orders.top_product_per_order(recs).collect()) == [(7, "p-a", 9.5), (8, "q", -2.0)]
    products = dict((r["order_id"], r["products"]) for r in orders.products_per_order(recs).collect())
    assert products == {7: "p-a p-b p-c", 8: "q"}


def test_delimited_text_keeps_field_count_with_nulls_and_empty_strings(spark, scratch):
    df = spark.createDataFrame([("a", None, ""), ('"q"', 1, "x y")], "a string, b long, c string")
    out = os.path.join(scratch, "out")
    write_delimited_text(df, out, ["a", "b", "c"])
    lines = spark.read.option("lineSep", "\n").text(out).collect()
    assert sorted(r[0] for r in lines) == ['"q"\t1\tx y', "a\t\t"]


def test_routes_without_rows_get_no_folder(spark, scratch):
    df = spark.createDataFrame([("13600000001", 1), ("99", 2), ("13611111111", 3)], "phone string, v long")
    out = os.path.join(scratch, "routed")
    write_routed_text(traffic.with_route(df), out, "route", ["phone", "v"], order_by=[F.col("v").desc()])
    assert sorted(n for n in os.listdir(out) if not n.startswith(("_", "."))) == ["route=0", "route=4"]


def test_duplicate_rows_and_lines_count_once(spark):
    rows = [
        ("landing/flow/dt=2026-11-02/hr=01/a.log", 0, "1\t136\t192.0.2.1\th\t3\t4\t200"),
        ("landing/flow/dt=2026-11-02/hr=01/a.log", 0, "1\t136\t192.0.2.1\th\t3\t4\t200"),
        ("landing/flow/dt=2026-11-02/hr=01/a-resent.log", 0, "1\t136\t192.0.2.1\th\t3\t4\t200"),
        ("landing/flow/dt=2026-11-02/hr=01/a.log", 40, "cut"),
        ("landing/flow/dt=2026-11-02/hr=01/a.log", 40, "cut"),
    ]
    log = spark.createDataFrame(rows, "path string, offset long, line string")
    totals = traffic.traffic_totals(traffic.traffic_records(log)).collect()
    assert [tuple(r) for r in totals] == [("136", 6, 8, 14)]
    assert traffic.invalid_log_lines(log).count() == 1


def test_repeated_edges_and_people_sharing_nobody(spark):
    edges = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "x"), ("c", "y"), ("a", None)], "person string, friend string")
    assert [tuple(r) for r in graph.common_friends(edges).collect()] == [("a", "b", "x")]
    lists = {r["person"]: r["friends"] for r in graph.friend_lists(edges).collect()}
    assert lists == {"a": "x", "b": "x", "c": "y"}


def test_unreadable_file_fails_the_pack(spark, scratch):
    tables = os.path.join(scratch, "tables")
    spark.createDataFrame([("inbox/a", None)], "path string, content binary").select(
        "path", F.current_timestamp().alias("modified_at"), "content"
    ).write.parquet(os.path.join(tables, "small_files.parquet"))
    with pytest.raises(Exception, match="unreadable file"):
        file_jobs.small_file_pack_job(spark, tables, output=os.path.join(scratch, "pack")).collect()
