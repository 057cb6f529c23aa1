"""Distributed numbering and top-k against brute force on invented rows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from linemill.operators.ordering import first_per_group, number_rows, top_k_per_group, top_n


def _rows(n=500, seed=3):
    rnd = random.Random(seed)
    return [(rnd.choice("abc"), rnd.randint(0, 40), f"k{i:04d}") for i in range(n)]


def test_number_rows_matches_row_number(spark):
    df = spark.createDataFrame(_rows(), "g string, v int, k string").repartition(7)
    order = [F.col("v").desc(), F.col("k").asc()]
    got = {r["k"]: r["position"] for r in number_rows(df, order).collect()}
    want = {r["k"]: r["p"] for r in df.withColumn("p", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_number_rows_within_groups(spark):
    df = spark.createDataFrame(_rows(), "g string, v int, k string").repartition(5)
    order = [F.col("v").asc(), F.col("k").asc()]
    got = {r["k"]: r["position"] for r in number_rows(df, order, group_by=["g"]).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {r["k"]: r["p"] for r in df.withColumn("p", F.row_number().over(w)).collect()}
    assert got == want


def test_number_rows_empty_input(spark):
    df = spark.createDataFrame([], "g string, v int, k string")
    assert number_rows(df, ["v"]).count() == 0


def test_top_n_takes_first_rows_and_all_when_fewer(spark):
    df = spark.createDataFrame([(1, "b"), (3, "a"), (3, "c"), (2, "d")], "v int, k string")
    got = [(r["position"], r["k"]) for r in top_n(df, [F.col("v").desc(), F.col("k").asc()], 3).orderBy("position").collect()]
    assert got == [(1, "a"), (2, "c"), (3, "d")]
    assert top_n(df, ["k"], 10).count() == 4


def test_top_k_per_group_and_first_per_group(spark):
    df = spark.createDataFrame([("x", 5, "p2"), ("x", 5, "p1"), ("x", 1, "p3"), ("y", 2, "p4")], "g string, v int, p string")
    ranked = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("p").asc()], 2)
    assert sorted((r["g"], r["rank"], r["p"]) for r in ranked.collect()) == [("x", 1, "p1"), ("x", 2, "p2"), ("y", 1, "p4")]
    first = first_per_group(df, ["g"], ["v", "p"], ["p"])
    assert sorted((r["g"], r["p"]) for r in first.collect()) == [("x", "p3"), ("y", "p4")]
