"""Approximate summaries with bounded memory: distinct counts, quantiles and
heavy hitters.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and
quantiles its Greenwald-Khanna summary (``percentile_approx``); both are
mergeable aggregates computed inside each task and merged after the shuffle.

Frequent items use Spark's frequency sketch (``approx_top_k``).  Heavy hitters,
whose rows carry weights, use a Misra-Gries summary of ``k`` counters per task, kept in a
pandas series over Arrow batches.  A summary undercounts an item by at most
``W / (k + 1)``, where W is the task's total weight; summing the summaries of
all tasks (an ordinary distributed ``groupBy``) undercounts by at most the
total weight over ``k + 1``.  So every item above a share ``s`` of the weight
is found once ``k + 1 > 1 / margin``, and nothing gets more than its true
weight.
"""

from __future__ import annotations

from collections.abc import Iterator

from math import ceil

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.session import checkpointed


def approx_distinct(
    df: DataFrame,
    col: str,
    group_by: tuple[str, ...] = (),
    rsd: float = 0.02,
    buckets: int = 64,
    name: str = "estimate",
) -> DataFrame:
    """Estimated number of distinct ``col`` values (per group), as a double.

    Values are hashed into ``buckets`` disjoint buckets (with a hash unrelated
    to the one HyperLogLog uses inside), each bucket gets its own sketch with
    relative standard error ``rsd``, and the estimates are added.  The errors
    of the buckets are independent, so the sum's relative standard error is
    about ``rsd / sqrt(buckets)``, while every sketch stays small and the
    buckets are merged in parallel.
    """
    bucket = F.pmod(F.hash(col), F.lit(buckets)).alias("_bucket")
    per_bucket = (
        df.filter(F.col(col).isNotNull())
        .groupBy(*group_by, bucket)
        .agg(F.approx_count_distinct(col, rsd).alias("_e"))
    )
    total = F.sum("_e").cast("double").alias(name)
    return per_bucket.groupBy(*group_by).agg(total) if group_by else per_bucket.agg(total)


def approx_quantiles(df: DataFrame, col: str, quantiles: list[float], accuracy: int = 20000) -> DataFrame:
    """``quantile, <col>``: one row per requested quantile.

    The rank error is at most ``N / accuracy``.
    """
    qs = F.percentile_approx(col, quantiles, accuracy).alias("values")
    arr = df.agg(qs)
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("values").alias(col))
    return arr.select(F.explode(pairs).alias("p")).select(F.col("p.quantile").alias("quantile"), F.col(f"p.{col}").alias(col))


def frequent_items(
    df: DataFrame, col: str, share: float, margin: float, buckets: int = 64, name: str = "estimate"
) -> DataFrame:
    """``<col>, <name>``: items that make up at least ``share`` of all rows with one, and about how many rows they have.

    Every such item is returned, none below ``share - margin``, and an estimate
    is at most ``margin / 2`` of all rows above the true count.  Items are dealt
    into ``buckets`` by hash, whose sketches are merged in parallel; the results
    (one row for each bucket) are checkpointed, so the input is read once.
    """
    if not 0 < margin < share:
        raise ValueError("margin must be positive and below share")
    # A sketch of m items is off by at most 3.5 / m of its rows.
    tracked, most = ceil(7 / margin), ceil(1 / (share - margin))
    items = df.select(F.col(col).alias("item")).filter("item is not null")
    found = items.groupBy(F.pmod(F.hash("item"), F.lit(buckets)).alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k(item, {most}, {tracked})").alias("top")
    )
    found = checkpointed(found)
    total = found.agg(F.sum("rows")).first()[0] or 0
    estimates = found.select(F.inline("top")).select(F.col("item").alias(col), F.col("count").cast("double").alias(name))
    return estimates.filter(F.col(name) >= share * total)


def _misra_gries(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="float64")
        total = 0.0
        for pdf in batches:
            if pdf.empty:
                continue
            total += float(pdf["weight"].sum())
            batch = pdf.groupby("item", sort=False, dropna=False)["weight"].sum()
            counters = counters.add(batch, fill_value=0.0)
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        kept = pd.DataFrame(
            {"item": counters.index.astype(object), "weight": counters.to_numpy(dtype="float64"), "task_total": False}
        )
        # One extra row carries the task's whole weight.
        yield pd.concat([kept, pd.DataFrame({"item": [None], "weight": [total], "task_total": [True]})], ignore_index=True)

    return summarise


def heavy_hitters(
    df: DataFrame,
    item_col: str,
    weight_col: str | None,
    share: float,
    margin: float,
    name: str = "estimate",
) -> DataFrame:
    """Items whose weight is at least ``share`` of the total, with estimates.

    Every item with weight >= ``share * W`` is returned, none with weight below
    ``(share - margin) * W``, and each estimate lies within ``margin / 2 * W``
    below the true weight.  ``weight_col=None`` counts rows.  Each task keeps
    ``2 / margin`` counters at most; the summaries (at most that many rows per
    task) are checkpointed, so the input is read once.
    """
    if not 0 < margin < share:
        raise ValueError("margin must be positive and below share")
    k = int(2.0 / margin)
    weight = F.lit(1.0) if weight_col is None else F.col(weight_col).cast("double")
    items = df.select(F.col(item_col).alias("item"), weight.alias("weight")).filter(F.col("item").isNotNull())
    item_type = df.schema[item_col].dataType.simpleString()
    summaries = checkpointed(
        items.mapInPandas(_misra_gries(k), schema=f"item {item_type}, weight double, task_total boolean")
    )
    total = summaries.filter("task_total").agg(F.sum("weight")).first()[0] or 0.0
    merged = summaries.filter(~F.col("task_total")).groupBy("item").agg(F.sum("weight").alias(name))
    threshold = (share - margin / 2.0) * total
    return merged.filter(F.col(name) >= F.lit(threshold)).select(F.col("item").alias(item_col), name)
