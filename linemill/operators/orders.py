"""Order lines: parsing, highest price per order, secondary sort and top lines.

One order can hold thousands of lines.  Every per-order result here is an
aggregate or a ``row_number`` filter, both of which Spark reduces inside each
task before the shuffle, so that order never lands in one task whole.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.parsing import order_line_record
from linemill.operators.graph import shared_friend_rows
from linemill.operators.ordering import add_total_before, number_rows
from linemill.operators.skew import join_totals
from linemill.session import checkpointed

ORDER_LINE_COLUMNS = ["path", "offset", "order_id", "product_id", "price"]


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Tag every order line with its record: ``path, offset, line, valid, order_id, product_id, price``."""
    rec = order_line_record("line")
    return lines.select(
        "path",
        "offset",
        "line",
        F.coalesce(rec["valid"], F.lit(False)).alias("valid"),
        rec["order_id"].alias("order_id"),
        rec["product_id"].alias("product_id"),
        rec["price"].alias("price"),
    )


def order_records(lines: DataFrame) -> DataFrame:
    """Valid order lines: ``path, offset, order_id, product_id, price``."""
    return parse_order_lines(lines).filter("valid").select(*ORDER_LINE_COLUMNS)


def max_price_per_order(records: DataFrame) -> DataFrame:
    """``order_id, price``: the highest price of each order, one row per order."""
    return records.groupBy("order_id").agg(F.max("price").alias("price"))


def top_product_per_order(records: DataFrame) -> DataFrame:
    """``order_id, product_id, price``: the line with the highest price; ties go to
    the smallest product id."""
    best = records.groupBy("order_id").agg(
        F.min(F.struct((-F.col("price")).alias("neg_price"), F.col("product_id"), F.col("price"))).alias("best")
    )
    return best.select("order_id", F.col("best.product_id").alias("product_id"), F.col("best.price").alias("price"))


def line_order() -> list:
    """Order of lines inside an order: price descending, then product, path, offset."""
    return [F.col("price").desc(), F.col("product_id").asc(), F.col("path").asc(), F.col("offset").asc()]


def secondary_sort_order() -> list:
    """Order id ascending, then the line order."""
    return [F.col("order_id").asc(), *line_order()]


def products_per_order(records: DataFrame, sep: str = " ") -> DataFrame:
    """``order_id, products, lines``: all product ids of an order, sorted, joined by ``sep``.

    Duplicates are kept.  The list of one order is the output row itself, so it
    is built in one place; the sort runs inside the aggregate, not over the
    whole data.
    """
    return records.groupBy("order_id").agg(
        F.array_join(F.sort_array(F.collect_list("product_id")), sep).alias("products"),
        F.count(F.lit(1)).alias("lines"),
    )


def bought_together(records: DataFrame, min_orders: int = 5) -> DataFrame:
    """``product_id, with_product_id, orders, confidence, lift`` of products that share at least ``min_orders`` orders.

    One row for either direction.  ``confidence`` is the share of the product's
    orders that also hold the other one, and ``lift`` how many times that is the
    other one's share of all orders.  A product counts once in an order.

    Products in fewer orders are dropped before any are paired.  An order of
    thousands of products is split into blocks, so no task pairs it alone.
    """
    baskets = checkpointed(records.select("order_id", "product_id").distinct())
    all_orders = baskets.agg(F.count_distinct("order_id")).first()[0]
    sold = checkpointed(baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_orders))
    listed = join_totals(baskets, sold, "product_id", "n").select(F.col("product_id").alias("person"), F.col("order_id").alias("friend"))
    pairs = shared_friend_rows(checkpointed(listed)).groupBy("person_a", "person_b").agg(F.count(F.lit(1)).alias("orders"))
    both = F.array(
        F.struct(F.col("person_a").alias("product_id"), F.col("person_b").alias("with_product_id")),
        F.struct(F.col("person_b").alias("product_id"), F.col("person_a").alias("with_product_id")),
    )
    pairs = pairs.filter(F.col("orders") >= min_orders).select(F.inline(both), "orders")
    other = sold.select(F.col("product_id").alias("with_product_id"), F.col("n").alias("with_n"))
    confidence = F.col("orders") / F.col("n")
    return pairs.join(sold, "product_id").join(other, "with_product_id").select(
        "product_id",
        "with_product_id",
        "orders",
        confidence.alias("confidence"),
        (confidence / (F.col("with_n") / F.lit(all_orders))).alias("lift"),
    )


def price_outliers(records: DataFrame, factor: float = 10.0) -> DataFrame:
    """Lines priced above ``factor`` times the median price of their product, with that ``median_price``.

    Products whose median isn't above zero have no usual price to compare with
    and are left out.
    """
    usual = records.groupBy("product_id").agg(F.median("price").alias("median_price")).filter("median_price > 0")
    far_above = records.join(usual, "product_id").filter(F.col("price") > factor * F.col("median_price"))
    return far_above.select(*ORDER_LINE_COLUMNS, "median_price")


def revenue_classes(records: DataFrame, a_share: str = "0.8", b_share: str = "0.95") -> DataFrame:
    """``position, product_id, orders, revenue, abc_class``: products by revenue, largest first.

    Class A are the products that bring in the first ``a_share`` of all positive revenue,
    the one that reaches it included; B those up to ``b_share``; C all others.
    Revenue is a decimal with two places, so that shares are compared exactly.
    """
    per_order = records.groupBy("product_id", "order_id").agg(F.sum("price").alias("revenue"))
    products = per_order.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").try_cast("decimal(28,2)").alias("revenue")
    )
    ranked = number_rows(products, [F.col("revenue").desc(), F.col("product_id").asc()])
    ranked = ranked.withColumn("earned", F.greatest("revenue", F.lit(0).cast("decimal(28,2)")))
    total = ranked.agg(F.sum("earned")).first()[0] or Decimal(0)
    # Sums are whole cents, so they are below a share just when they are below it rounded up.
    below = lambda share: F.col("before") < F.lit((total * Decimal(share)).quantize(Decimal("0.01"), ROUND_CEILING))
    abc_class = F.when(below(a_share), "A").when(below(b_share), "B").otherwise("C")
    placed = add_total_before(ranked, "earned", "before")
    return placed.select("position", "product_id", "orders", "revenue", abc_class.alias("abc_class"))
