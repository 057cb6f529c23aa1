"""Record parsers on invented lines, including ragged and bad ones.

The log lines, phones and order lines below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linemill.functions.parsing import log_hour_from_path, order_line_record, traffic_log_record, traffic_summary_record


def _rec(spark, fn, line):
    return spark.createDataFrame([(line,)], "line string").select(fn("line").alias("r")).first()["r"].asDict()


@pytest.mark.parametrize(
    "line, phone, up, down, status",
    [
        ("1\t13600000001\t192.0.2.1\texample.com\t10\t30\t200", "13600000001", 10, 30, "200"),
        ("2 \t13600000001\t192.0.2.2\t\t\t5\t0\t404", "13600000001", 5, 0, "404"),
        ("3\t13600000001\t192.0.2.2\t\t\t5\t 12\t404\t", "13600000001", 5, 12, "404"),
        ("4\t+8613600000001\t192.0.2.2\th\t 7 \t8\t500\r", "+8613600000001", 7, 8, "500"),
        ("5\t 1360\t192.0.2.2\th\t999999999999999999\t0\t200", " 1360", 999999999999999999, 0, "200"),
    ],
)
def test_valid_traffic_lines(spark, line, phone, up, down, status):
    r = _rec(spark, traffic_log_record, line)
    host = line.split("\t")[3]
    assert r == {"valid": True, "phone": phone, "host": host, "up_flow": up, "down_flow": down, "status": status}


@pytest.mark.parametrize(
    "line",
    [
        "",
        "1\t136\t192.0.2.1",
        "1\t13600000001\t192.0.2.1\texample.com\t1.5\t30\t200",
        "1\t13600000001\t192.0.2.1\texample.com\t-\t30\t200",
        "1\t13600000001\t192.0.2.1\texample.com\t10\t30",
        "1\t13600000001\t192.0.2.1\texample.com\t1000000000000000000\t30\t200",
        "1\t13600000001\t192.0.2.1\ta\tb\tc\t10\t30\t200",
        None,
    ],
)
def test_invalid_traffic_lines(spark, line):
    assert _rec(spark, traffic_log_record, line)["valid"] in (False, None)


def test_summary_recomputes_total_and_reads_stored_one(spark):
    r = _rec(spark, traffic_summary_record, "13600000001\t 15\t30 \t99\r")
    assert (r["valid"], r["phone"], r["up_flow"], r["down_flow"], r["total_flow"], r["stored_total"]) == (
        True, "13600000001", 15, 30, 45, 99)
    assert _rec(spark, traffic_summary_record, "phone\tup\tdown\ttotal")["valid"] is False
    assert _rec(spark, traffic_summary_record, "")["valid"] is False
    assert _rec(spark, traffic_summary_record, "p\t1\t2")["stored_total"] is None
    assert _rec(spark, traffic_summary_record, "p\t1\t2\tx")["stored_total"] is None


@pytest.mark.parametrize(
    "line, order_id, product, price",
    [
        ("0000042\titem_a\t19.5", 42, "item_a", 19.5),
        ("12345678901234\tprd-a00012\t1.2340E+02 ", 12345678901234, "prd-a00012", 123.4),
        ("0000001\tp\t-3", 1, "p", -3.0),
        ("0000001\tp\t+.5\textra", 1, "p", 0.5),
    ],
)
def test_valid_order_lines(spark, line, order_id, product, price):
    r = _rec(spark, order_line_record, line)
    assert (r["valid"], r["order_id"], r["product_id"], r["price"]) == (True, order_id, product, pytest.approx(price))


@pytest.mark.parametrize("line", ["0000001\tp\t", "0000001\tp\tN/A", "0000001 p 1.0", "x1\tp\t1.0", " 1\tp\t1.0", ""])
def test_invalid_order_lines(spark, line):
    assert _rec(spark, order_line_record, line)["valid"] is False


def test_log_hour_from_path_is_utc(spark):
    df = spark.createDataFrame([("landing/flow/dt=2026-11-05/hr=23/c-1.log",), ("elsewhere/x.log",)], "p string")
    hours = [r[0] for r in df.select(F.date_format(log_hour_from_path("p"), "yyyy-MM-dd HH:mm")).collect()]
    assert hours == ["2026-11-05 23:00", None]


def test_lines_with_very_many_fields(spark):
    more = "\tx" * 100_000
    assert _rec(spark, traffic_summary_record, "13600000001\t10\t20" + more)["valid"]
    assert _rec(spark, order_line_record, "0000001\tprd-a00012\t12.5" + more)["valid"]
    assert not _rec(spark, order_line_record, "0000001\tprd-a00012\t12.5x" + more)["valid"]
