"""Approximate summaries checked against exact answers."""

from __future__ import annotations

import math
import random
from collections import Counter

from linemill.operators import sketches
from linemill.plans import traffic_jobs, word_jobs


def test_heavy_hitters_bounds_on_skewed_items(spark):
    rnd = random.Random(11)
    items = [("hot",)] * 3000 + [(f"w{rnd.randint(0, 3000)}",) for _ in range(20000)] + [("warm",)] * 300
    df = spark.createDataFrame(items, "item string").repartition(6)
    share, margin = 0.01, 0.001
    got = {r["item"]: r["estimate"] for r in sketches.heavy_hitters(df, "item", None, share, margin).collect()}
    exact = Counter(i for (i,) in items)
    n = len(items)
    for item, c in exact.items():
        if c >= share * n:
            assert item in got
        if c < (share - margin) * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - exact[item]) <= margin * n


def test_frequent_items_bounds_with_small_sketches_and_nulls(spark):
    rnd = random.Random(12)
    items = ["hot"] * 9000 + ["warm"] * 2500 + [f"w{rnd.randint(0, 9000)}" for _ in range(30000)]
    df = spark.createDataFrame([(i,) for i in [*items, *[None] * 500]], "item string").repartition(5)
    share, margin = 0.05, 0.03
    got = {r["item"]: r["estimate"] for r in sketches.frequent_items(df, "item", share, margin, buckets=2).collect()}
    assert set(got) == {"hot", "warm"}
    assert 0 <= got["hot"] - 9000 <= margin / 2 * len(items) and 0 <= got["warm"] - 2500 <= margin / 2 * len(items)
    assert sketches.frequent_items(df.limit(0), "item", share, margin).collect() == []


def test_approx_top_words_bounds(spark, tables):
    got = {r["word"]: r["count_estimate"] for r in word_jobs.approx_top_words(spark, tables).collect()}
    from linemill.operators.words import word_count

    lines = spark.read.parquet(f"{tables}/corpus_lines.parquet")
    exact = {r["word"]: r["count"] for r in word_count(lines).collect()}
    n = sum(exact.values())
    assert {w for w, c in exact.items() if c >= 0.001 * n} <= set(got)
    assert not {w for w in got if exact[w] < 0.0009 * n}
    assert all(abs(est - exact[w]) <= 0.0001 * n for w, est in got.items())


def test_approx_top_phones_bounds(spark, tables):
    got = {r["phone"]: r["flow_estimate"] for r in traffic_jobs.approx_top_phones(spark, tables).collect()}
    exact = {r["phone"]: r["total_flow"] for r in traffic_jobs.flow_sum_job(spark, tables).collect()}
    t = sum(exact.values())
    assert {p for p, v in exact.items() if v >= 0.01 * t} <= set(got)
    assert not {p for p in got if exact[p] < 0.009 * t}
    assert all(abs(est - exact[p]) <= 0.001 * t for p, est in got.items())


def test_distinct_and_quantiles_within_tolerance(spark, tables):
    exact = {r["phone"]: r["total_flow"] for r in traffic_jobs.flow_sum_job(spark, tables).collect()}
    routes = traffic_jobs.phone_route_job(spark, tables).groupBy("route").count().collect()
    est = {r["route"]: r["phones_estimate"] for r in traffic_jobs.approx_distinct_phones_per_route(spark, tables).collect()}
    for r in routes:
        assert abs(est[r["route"]] - r["count"]) <= 0.05 * r["count"]
    totals = sorted(exact.values())
    n = len(totals)
    for r in traffic_jobs.approx_flow_total_quantiles(spark, tables).collect():
        target = math.ceil(r["quantile"] * n)
        ranks = [i + 1 for i, v in enumerate(totals) if v == r["total_flow"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.001 * n + 1
    distinct = word_jobs.approx_distinct_words(spark, tables).first()[0]
    exact_words = word_jobs.word_count_job(spark, tables).count()
    assert abs(distinct - exact_words) <= 0.02 * exact_words
