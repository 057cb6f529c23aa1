"""Every library job compared with the SQL stating its expected result, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from linemill.plans import file_jobs, file_sql, friend_jobs, friend_sql, order_jobs, order_sql
from linemill.plans import traffic_jobs, traffic_sql, word_jobs, word_sql

from oracle import assert_same_rows

CASES = [
    (traffic_jobs.flow_sum_job, traffic_sql.PER_PHONE_TOTALS_SQL),
    (traffic_jobs.flow_sum_routed_job, traffic_sql.PER_PHONE_TOTALS_WITH_ROUTE_SQL),
    (traffic_jobs.flow_log_parse, traffic_sql.VALID_LOG_RECORDS_SQL),
    (traffic_jobs.phone_route_job, traffic_sql.PHONE_ROUTES_SQL),
    (traffic_jobs.flow_hourly_totals, traffic_sql.HOURLY_ROUTE_TOTALS_SQL),
    (traffic_jobs.flow_route_totals, traffic_sql.ROUTE_TOTALS_SQL),
    (traffic_jobs.flow_top_n_per_route, traffic_sql.TOP_PHONES_PER_ROUTE_SQL),
    (traffic_jobs.flow_summary_parse, traffic_sql.VALID_SUMMARY_ROWS_SQL),
    (traffic_jobs.flow_summary_reconcile, traffic_sql.SUMMARY_MISMATCHES_SQL),
    (traffic_jobs.flow_sort_job, traffic_sql.SORTED_SUMMARY_SQL),
    (traffic_jobs.flow_sort_routed_job, traffic_sql.SORTED_SUMMARY_PER_ROUTE_SQL),
    (traffic_jobs.flow_top_n_job, traffic_sql.TOP_SUMMARY_ROWS_SQL),
    (traffic_jobs.delimited_text_sink, traffic_sql.SUMMARY_TEXT_LINES_SQL),
    (order_jobs.order_max_price_job, order_sql.MAX_PRICE_PER_ORDER_SQL),
    (order_jobs.order_lines_parse, order_sql.VALID_ORDER_LINES_SQL),
    (order_jobs.order_lines_secondary_sort, order_sql.ORDER_LINES_BY_ID_AND_PRICE_SQL),
    (order_jobs.order_top_product, order_sql.TOP_PRODUCT_PER_ORDER_SQL),
    (order_jobs.order_top_k_lines, order_sql.TOP_LINES_PER_ORDER_SQL),
    (order_jobs.top_orders_by_max_price, order_sql.TOP_ORDERS_BY_MAX_PRICE_SQL),
    (order_jobs.order_products, order_sql.PRODUCTS_PER_ORDER_SQL),
    (order_jobs.order_price_outliers, order_sql.LINES_ABOVE_TEN_TIMES_MEDIAN_PRICE_SQL),
    (word_jobs.word_count_job, word_sql.WORD_COUNTS_SQL),
    (word_jobs.word_count_combiner_job, word_sql.WORD_COUNTS_SQL),
    (word_jobs.key_count_job, word_sql.KEY_COUNTS_SQL),
    (word_jobs.line_batch_word_count_job, word_sql.WORD_COUNTS_SQL),
    (word_jobs.key_value_split, word_sql.KEY_VALUE_SPLIT_SQL),
    (word_jobs.line_batch_scan, word_sql.LINE_BATCHES_SQL),
    (word_jobs.tokenize_lines, word_sql.TOKENS_SQL),
    (word_jobs.top_words, word_sql.TOP_WORDS_SQL),
    (word_jobs.inverted_index, word_sql.INVERTED_INDEX_SQL),
    (word_jobs.word_document_frequency, word_sql.DOCUMENT_FREQUENCY_SQL),
    (word_jobs.key_first_value, word_sql.FIRST_LINE_PER_KEY_SQL),
    (word_jobs.file_line_counts, word_sql.FILE_LINE_COUNTS_SQL),
    (friend_jobs.common_friends_job, friend_sql.COMMON_FRIENDS_SQL),
    (friend_jobs.friend_lists, friend_sql.FRIEND_LISTS_SQL),
    (friend_jobs.friend_recommendations, friend_sql.RECOMMENDATIONS_SQL),
    (friend_jobs.friend_components, friend_sql.COMPONENTS_SQL),
    (friend_jobs.friend_distances, friend_sql.DISTANCES_SQL),
    (friend_jobs.friend_degrees, friend_sql.DEGREES_SQL),
    (friend_jobs.mutual_friend_pairs, friend_sql.MUTUAL_PAIRS_SQL),
    (file_jobs.small_file_pack_job, file_sql.PACKED_FILES_IN_PATH_ORDER_SQL),
    (file_jobs.small_file_duplicates, file_sql.DUPLICATE_FILE_GROUPS_SQL),
    (traffic_jobs.flow_usage_change, traffic_sql.USAGE_NOW_AND_BEFORE_SQL),
    (order_jobs.products_bought_together_job, order_sql.PRODUCTS_SHARING_FIVE_ORDERS_SQL),
    (traffic_jobs.flow_site_report_job, traffic_sql.TRAFFIC_PER_SITE_SQL),
    (order_jobs.product_abc_report_job, order_sql.PRODUCTS_BY_REVENUE_CLASS_SQL),
    (traffic_jobs.flow_status_totals, traffic_sql.STATUS_ROUTE_TOTALS_SQL),
    (traffic_jobs.flow_late_files, traffic_sql.LATE_FILES_SQL),
    (word_jobs.corpus_duplicate_files, word_sql.DUPLICATE_TEXT_FILES_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, small_tables, job, sql):
    assert_same_rows(job(spark, small_tables), small_tables, sql)


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql_on_odd_rows(spark, odd_tables, job, sql):
    assert_same_rows(job(spark, odd_tables), odd_tables, sql)


@pytest.mark.parametrize(
    "job, sql",
    [
        (traffic_jobs.flow_sum_job, traffic_sql.PER_PHONE_TOTALS_SQL),
        (order_jobs.order_top_k_lines, order_sql.TOP_LINES_PER_ORDER_SQL),
        (word_jobs.word_count_job, word_sql.WORD_COUNTS_SQL),
        (word_jobs.document_keywords_job, word_sql.TEN_KEYWORDS_PER_FILE_SQL),
        (order_jobs.products_bought_together_job, order_sql.PRODUCTS_SHARING_FIVE_ORDERS_SQL),
        (friend_jobs.common_friends_job, friend_sql.COMMON_FRIENDS_SQL),
    ],
    ids=["flow_sum", "order_top_k", "word_count", "keywords", "bought_together", "common_friends"],
)
def test_larger_tables(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), tables, sql)


@pytest.mark.parametrize("threshold", [2, 4])
def test_recommendations_with_a_low_hot_threshold(spark, small_tables, odd_tables, threshold):
    from linemill.operators import graph

    for tables in (small_tables, odd_tables):
        edges = spark.read.parquet(f"{tables}/friend_edges.parquet")
        assert_same_rows(graph.recommendations(edges, hot_threshold=threshold), tables, friend_sql.RECOMMENDATIONS_SQL)
