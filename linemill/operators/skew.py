"""Joins that spread the rows of very frequent keys over many tasks, or leave a large side in place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most keys that are sent to every task because each of them has so many rows.
MOST_FREQUENT = 100_000


def broadcast_if_few(rows: DataFrame, most: int = MOST_FREQUENT) -> DataFrame:
    """``rows``, sent to every task of a join unless there are more than ``most``, so that the other side isn't shuffled.

    They are counted first and read again for the join.
    """
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows


def join_totals(rows: DataFrame, totals: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of ``totals``, which holds each ``key`` once and in ``size`` the number of its rows.

    Keys that hold more than one in ``MOST_FREQUENT`` of all rows are broadcast, so
    their rows stay where they are; there can't be more than that many of them.
    The others are joined by a shuffle.  Rows whose key isn't in ``totals`` are left
    out.  Both inputs are read several times and should be materialised.
    """
    total = totals.agg(F.sum(size)).first()[0] or 0
    frequent = F.col(size) > total / MOST_FREQUENT
    hot = F.broadcast(totals.filter(frequent))
    others = rows.join(hot.select(key), key, "left_anti").join(totals.filter(~frequent), key)
    return others.unionByName(rows.join(hot, key))
