"""Plain delimited text output: one line per row, fields joined by a separator,
no header, no quoting and no escaping.

Spark's CSV writer quotes empty strings and escapes quotes, so rows are turned
into a single string column and written with the text writer.  Nulls become
empty fields so that every line keeps its field count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.columns import as_column
from linemill.sources.text import scan_text_files


def _field(col: Column | str) -> Column:
    c = as_column(col)
    return F.coalesce(c.cast("string"), F.lit(""))


def delimited_line(cols: Sequence[Column | str], sep: str = "\t") -> Column:
    """The text line for one row: fields as plain text joined by ``sep``."""
    return F.concat_ws(sep, *[_field(c) for c in cols])


def write_delimited_text(
    df: DataFrame,
    path: str,
    cols: Sequence[str] | None = None,
    sep: str = "\t",
    order_by: Sequence[Column | str] | None = None,
) -> None:
    """Write ``df`` as delimited text to a new folder ``path`` (fails if it exists).

    With ``order_by`` the rows are globally sorted first: Spark range partitions
    them, and the part files, read in name order, hold the lines in that order.
    """
    cols = list(cols or df.columns)
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    out.select(delimited_line(cols, sep).alias("value")).write.mode("errorifexists").text(path)


def read_delimited_text(spark: SparkSession, path: str, columns: Mapping[str, str], sep: str = "\t") -> DataFrame:
    """Rows that ``write_delimited_text`` wrote, given the names and types of their columns.

    For columns whose values don't contain ``sep``.
    """
    fields = F.split(F.col("line"), rf"\Q{sep}\E")
    typed = [fields.getItem(k).cast(kind).alias(name) for k, (name, kind) in enumerate(columns.items())]
    return scan_text_files(spark, path, with_offset=False).select(*typed)


def write_routed_text(
    df: DataFrame,
    path: str,
    route_col: str,
    cols: Sequence[str],
    order_by: Sequence[Column | str],
    sep: str = "\t",
) -> None:
    """Write one output folder per route value, ``<path>/<route_col>=<n>/``.

    Each route's lines are in ``order_by`` order across its part files (read in
    name order).  Rows are range partitioned on the route and the sort keys, so
    a large route is written by several tasks instead of one.  A route without
    rows gets no folder.  Fails if ``path`` exists.
    """
    ordering = [F.col(route_col).asc(), *[as_column(c) for c in order_by]]
    (
        df.repartitionByRange(*ordering)
        .sortWithinPartitions(*ordering)
        .select(route_col, delimited_line(cols, sep).alias("value"))
        .write.mode("errorifexists")
        .partitionBy(route_col)
        .text(path)
    )
