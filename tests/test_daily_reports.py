"""Reports per day and unusual prices, on invented log and order lines."""

import datetime

from linemill.plans import order_jobs, traffic_jobs

DAY, NEXT = datetime.date(2026, 11, 2), datetime.date(2026, 11, 3)


def test_daily_phone_totals(spark, scratch):
    line = "1\t13600000001\t192.0.2.1\th\t10\t20\t200"
    rows = [
        ("landing/flow/dt=2026-11-02/hr=00/a.log", 0, line),
        ("landing/flow/dt=2026-11-02/hr=00/a.log", 0, line),
        ("landing/flow/dt=2026-11-02/hr=05/b.log", 0, line),
        ("landing/flow/dt=2026-11-03/hr=00/a.log", 0, line),
        ("landing/flow/dt=2026-11-03/hr=00/a.log", 40, "bad"),
    ]
    spark.createDataFrame(rows, "path string, offset long, line string").write.parquet(f"{scratch}/flow_log.parquet")
    got = {tuple(r) for r in traffic_jobs.flow_daily_phone_totals(spark, scratch).collect()}
    assert got == {(DAY, "13600000001", 20, 40, 60), (NEXT, "13600000001", 10, 20, 30)}


def test_daily_revenue(spark, scratch):
    rows = [
        ("orders/2026-11-02/a.tsv", 0, "0000001\tprd-1\t2.5"),
        ("orders/2026-11-02/a.tsv", 20, "0000001\tprd-1\t2.5"),
        ("orders/2026-11-02/a.tsv", 40, "0000002\tprd-2\t-1"),
        ("orders/2026-11-03/a.tsv", 0, "1\tprd-1\t4 \tmore"),
        ("orders/2026-11-03/a.tsv", 20, "1\tprd-1\tN/A"),
    ]
    spark.createDataFrame(rows, "path string, offset long, line string").write.parquet(f"{scratch}/order_lines.parquet")
    got = {tuple(r) for r in order_jobs.order_daily_revenue(spark, scratch).collect()}
    assert got == {(DAY, 4.0, 2), (NEXT, 4.0, 1)}


def test_price_outliers(spark, scratch):
    prices = {"prd-1": ["1", "3", "20", "20.5", "1", "3"], "prd-2": ["-1", "0", "50"], "prd-3": ["7"]}
    lines = [f"{n}\t{product}\t{price}" for product, some in prices.items() for n, price in enumerate(some, 1)]
    rows = [("orders/2026-11-02/a.tsv", n, line) for n, line in enumerate([*lines, "9\tprd-1\tN/A"])]
    spark.createDataFrame(rows, "path string, offset long, line string").write.parquet(f"{scratch}/order_lines.parquet")
    assert order_jobs.order_price_outliers(spark, scratch).count() == 0
    got = [tuple(r) for r in order_jobs.order_price_outliers(spark, scratch, factor=20 / 3).collect()]
    assert got == [("orders/2026-11-02/a.tsv", 3, 4, "prd-1", 20.5, 3.0)]
