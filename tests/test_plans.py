"""Plan shapes: pruned scans, no Python in the hot path, bounded top-k operators."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from linemill.plans import order_jobs, word_jobs
from linemill.operators import traffic, words
from linemill.sources.tables import read_table


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_traffic_totals_scan_only_needed_columns_without_python(spark, small_tables):
    log = read_table(spark, small_tables, "flow_log")
    plan = _plan(traffic.traffic_totals(traffic.traffic_records(log)))
    assert "ReadSchema: struct<path:string,offset:bigint,line:string>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "HashAggregate" in plan


def test_top_k_per_order_uses_window_group_limit(spark, small_tables):
    plan = _plan(order_jobs.order_top_k_lines(spark, small_tables))
    assert "WindowGroupLimit" in plan


def test_top_words_uses_take_ordered(spark, small_tables):
    plan = _plan(word_jobs.top_words(spark, small_tables))
    assert "TakeOrderedAndProject" in plan


def test_word_count_is_partially_aggregated(spark, small_tables):
    lines = read_table(spark, small_tables, "corpus_lines")
    plan = _plan(words.word_count_combined(lines, ["path"]))
    assert plan.count("HashAggregate") >= 2
    assert "BatchEvalPython" not in plan
