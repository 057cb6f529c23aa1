"""Sorting, numbering and top-k operators.

``number_rows`` gives every row its 1-based position in a total order, overall
or within a few large groups, without an unpartitioned window: Spark range
partitions and sorts the rows, each row's place inside its partition comes
from ``monotonically_increasing_id``, and the partitions are chained by a
running count over a table with one row per (partition, group).  The sorted
rows are checkpointed first so the numbering and the rows it is joined back to
come from the same materialised sort.

Top-k per group uses ``row_number`` with a filter, which Spark plans as a
``WindowGroupLimit`` on both sides of the shuffle, so a very large group only
sends its best k rows per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions.columns import as_column
from linemill.session import checkpointed

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [as_column(c) for c in cols]


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    name: str = "position",
    checkpoint: bool = True,
) -> DataFrame:
    """Add ``name``: 1-based position by ``order_by`` (within ``group_by`` when given).

    Meant for global sorts and for a handful of large groups; for many small
    groups a partitioned ``row_number`` is the simpler choice.  Positions are
    exact when ``order_by`` is a total order; rows tied in every key get
    consecutive positions in an arbitrary order.  The result is range
    partitioned and sorted by the group and ``order_by``.
    """
    ordering = [F.col(g).asc() for g in group_by] + _cols(order_by)
    sorted_rows = (
        df.repartitionByRange(*ordering)
        .sortWithinPartitions(*ordering)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS))
    )
    if checkpoint:
        sorted_rows = checkpointed(sorted_rows)
    gcols = list(group_by)
    counts = sorted_rows.groupBy("_part", *gcols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    earlier = (Window.partitionBy(*gcols) if gcols else Window).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bases = counts.select(
        "_part", *gcols, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base")
    )
    # Without groups the table has one row per partition, a size fixed by the
    # plan, so it is broadcast; with groups it is bounded by partitions plus
    # groups and joined normally.
    numbered = sorted_rows.join(F.broadcast(bases) if not gcols else bases, ["_part", *gcols])
    return numbered.withColumn(name, (F.col("_base") + F.col("_row") - F.col("_first") + 1).cast("long")).drop(
        "_part", "_row", "_first", "_base"
    )


def add_total_before(numbered: DataFrame, value: str, name: str, slice_rows: int = 1 << 20) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows with a smaller ``position`` (see ``number_rows``).

    Sums run within slices of ``slice_rows`` positions, each starting from the sum of the
    slices before it, so no task ever holds more than one slice.
    """
    sliced = numbered.withColumn("_slice", F.floor(F.col("position") / slice_rows))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0)
    sums = sliced.groupBy("_slice").agg(F.sum(value).alias("_sum"))
    bases = sums.select("_slice", F.coalesce(F.sum("_sum").over(before(Window.orderBy("_slice"))), none).alias("_base"))
    within = F.coalesce(F.sum(value).over(before(Window.partitionBy("_slice").orderBy("position"))), none)
    placed = sliced.withColumn("_within", within).join(bases, "_slice")
    return placed.withColumn(name, F.col("_base") + F.col("_within")).drop("_slice", "_within", "_base")


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows by ``order_by`` (all if fewer), numbered 1 to n.

    Spark plans ``orderBy(...).limit(n)`` as ``TakeOrderedAndProject``: each task
    keeps its best n rows and only those are merged, so the final window runs
    over at most n rows.
    """
    best = df.orderBy(*_cols(order_by)).limit(n)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*_cols(order_by))).cast("long"))


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order_by``, numbered 1 to k in ``name``."""
    w = Window.partitionBy(*group_by).orderBy(*_cols(order_by))
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k).withColumn(name, F.col(name).cast("int"))


def first_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """One row per group: the values of the row first in ascending ``order_by``.

    Done as ``min`` over a struct of the ordering and kept columns, an ordinary
    aggregate that Spark pre-aggregates inside each task, so a hot group costs
    one row per task in the shuffle.
    """
    packed = F.struct(*[F.col(c) for c in order_by], *[F.col(c).alias(f"_k_{c}") for c in keep])
    first = df.groupBy(*group_by).agg(F.min(packed).alias("_first"))
    return first.select(*group_by, *[F.col(f"_first._k_{c}").alias(c) for c in keep])
