"""Order jobs over the raw order line files (``order_lines``)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.text import split_fields
from linemill.operators import orders
from linemill.operators.ordering import number_rows, top_k_per_group, top_n
from linemill.plans.common import new_output_folder, output_location, write_quarantine
from linemill.session import checkpointed
from linemill.sources.delimited import read_delimited_text, write_delimited_text
from linemill.sources.text import read_lines, scan_text_files


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, tables_dir, "order_lines")


def order_max_price_job(spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Highest price of each order, written as ``order_id<TAB>price`` lines in id order.

    Exactly one row per order, also when lines tie at the top price.  Invalid
    lines go to ``quarantine``.  Returns the written rows.
    """
    output = output_location(spark, output, "order-max-price")
    quarantine = quarantine or output.rstrip("/") + "_quarantine"
    # Parsed once and kept on executor disk while both outputs are written.
    parsed = orders.parse_order_lines(_lines(spark, tables_dir)).select(
        "path", "offset", "valid", "order_id", "product_id", "price", F.when(~F.col("valid"), F.col("line")).alias("line")
    ).persist(StorageLevel.DISK_ONLY)
    try:
        best = orders.max_price_per_order(parsed.filter("valid"))
        write_delimited_text(best, output, ["order_id", "price"], order_by=[F.col("order_id").asc()])
        write_quarantine(parsed.filter(~F.col("valid")).select("path", "offset", "line"), quarantine)
    finally:
        parsed.unpersist()
    f = split_fields(F.col("line"), "\t")
    written = scan_text_files(spark, output, with_offset=False)
    return written.select(
        F.element_at(f, 1).cast("long").alias("order_id"), F.element_at(f, 2).cast("double").alias("price")
    )


def order_lines_parse(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Valid order lines as ``path, offset, order_id, product_id, price``; invalid ones to ``quarantine``."""
    quarantine = output_location(spark, quarantine, "order-lines-quarantine")
    # Parsed once into the checkpoint directory for both the quarantine and the records.
    parsed = checkpointed(
        orders.parse_order_lines(_lines(spark, tables_dir)).select(
            "path", "offset", "valid", "order_id", "product_id", "price", F.when(~F.col("valid"), F.col("line")).alias("line")
        )
    )
    write_quarantine(parsed.filter(~F.col("valid")).select("path", "offset", "line"), quarantine)
    return parsed.filter("valid").select(*orders.ORDER_LINE_COLUMNS)


def order_lines_secondary_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All valid lines by order id ascending, then price descending (product,
    path and offset settle ties), with their ``position``."""
    records = orders.order_records(_lines(spark, tables_dir))
    numbered = number_rows(records, orders.secondary_sort_order())
    return numbered.select("position", "order_id", "price", "product_id", "path", "offset")


def order_top_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order, the product of the most expensive line (smallest product id on ties)."""
    return orders.top_product_per_order(orders.order_records(_lines(spark, tables_dir)))


def order_top_k_lines(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k most expensive lines of each order, ranked 1 to k."""
    records = orders.order_records(_lines(spark, tables_dir))
    ranked = top_k_per_group(records, ["order_id"], orders.line_order(), k, name="rank")
    return ranked.select("order_id", "rank", "product_id", "price")


def top_orders_by_max_price(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n orders whose most expensive line is priciest (order id settles ties)."""
    best = orders.max_price_per_order(orders.order_records(_lines(spark, tables_dir)))
    return top_n(best, [F.col("price").desc(), F.col("order_id").asc()], n).select("position", "order_id", "price")


def order_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order, all product ids (duplicates kept) sorted and space-joined, and the line count."""
    return orders.products_per_order(orders.order_records(_lines(spark, tables_dir)))


def order_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and number of orders per order file date; an order with lines on two dates counts on both."""
    records = orders.order_records(_lines(spark, tables_dir))
    order_date = F.regexp_extract("path", r"orders/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1).try_cast("date")
    return records.groupBy(order_date.alias("order_date")).agg(
        F.sum("price").alias("revenue"), F.count_distinct("order_id").alias("orders")
    )


def order_price_outliers(spark: SparkSession, tables_dir: str, factor: float = 10.0) -> DataFrame:
    """Lines priced far above the usual price of their product, to catch pricing and entry errors."""
    return orders.price_outliers(orders.order_records(_lines(spark, tables_dir)), factor)


def products_bought_together_job(
    spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None, min_orders: int = 5
) -> DataFrame:
    """Products found together in at least ``min_orders`` orders, with the confidence and lift of each pairing.

    Writes ``product, other product, orders, confidence, lift`` lines to ``output``
    (refused if it exists) and invalid lines to ``quarantine``.  Returns the written rows.
    """
    output = output_location(spark, output, "bought-together").rstrip("/")
    parsed = orders.parse_order_lines(_lines(spark, tables_dir))
    write_quarantine(parsed.filter(~F.col("valid")).select("path", "offset", "line"), quarantine or f"{output}_quarantine")
    columns = {"product_id": "string", "with_product_id": "string", "orders": "long", "confidence": "double", "lift": "double"}
    write_delimited_text(orders.bought_together(parsed.filter("valid"), min_orders), output, list(columns))
    return read_delimited_text(spark, output, columns)


def product_abc_report_job(
    spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """All products ranked by revenue, the few that bring in most of it marked A, the next ones B and the rest C.

    Writes ``position, product, orders, revenue, class`` lines in position order to
    ``output`` (refused if it exists) and invalid lines to ``quarantine``.  Returns the written rows.
    """
    output = new_output_folder(spark, output, "product-abc")
    parsed = orders.parse_order_lines(_lines(spark, tables_dir))
    write_quarantine(parsed.filter(~F.col("valid")).select("path", "offset", "line"), quarantine or f"{output}_quarantine")
    columns = {"position": "long", "product_id": "string", "orders": "long", "revenue": "double", "abc_class": "string"}
    write_delimited_text(orders.revenue_classes(parsed.filter("valid")), output, list(columns), order_by=["position"])
    return read_delimited_text(spark, output, columns)
