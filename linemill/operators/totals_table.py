"""A per-phone traffic totals table kept current by merging loads of log lines.

Layout of a table folder:

* ``v=<n>/bucket=<b>/`` -- totals of the phones in bucket b after merge n (Parquet), only
  for buckets that hold a phone of its load;
* ``_lines/v=<n>/day=<log day>/`` -- the ``(path, offset)`` of every line merge n
  applied, valid or not, partitioned by the log date in the path;
* ``_quarantine/v=<n>/`` -- the invalid lines merge n met first;
* ``_commits/<n>`` -- written last; a version without it never happened.  It names
  the version that each bucket was last written by.

A merge skips every line whose ``(path, offset)`` an earlier merge applied, so
repeating a load, or a load overlapping an earlier one, changes nothing.  The
lookup is an anti-join on the line key that reads only the ledger's folders of
the log days present in the load.  Phones are dealt into buckets by a hash, and a
merge reads and writes only the buckets its load touches.  Earlier versions are
never modified, so a failed merge leaves the table as it was.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linemill.operators import traffic
from linemill.sources import fs
from linemill.session import checkpointed

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("phone", T.StringType()),
        T.StructField("up_flow", T.LongType()),
        T.StructField("down_flow", T.LongType()),
        T.StructField("total_flow", T.LongType()),
    ]
)


def _versions(spark: SparkSession, table: str) -> list[int]:
    return sorted(int(n) for n in fs.list_children(spark, f"{table}/_commits", directories=False) if n.isdigit())


def _log_day(path_col: str = "path"):
    """Days since 1970-01-01 of the log date in the path; -1 when it has none."""
    date = F.try_to_date(F.regexp_extract(F.col(path_col), r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")
    return F.coalesce(F.datediff(date, F.lit("1970-01-01").cast("date")), F.lit(-1)).cast("int")


def _layout(spark: SparkSession, table: str) -> dict:
    """``buckets``, the number of buckets, and ``written``, the version that holds each one now."""
    versions = _versions(spark, table)
    return json.loads(fs.read_marker(spark, f"{table}/_commits/{versions[-1]}")) if versions else {"buckets": None, "written": {}}


def _read_buckets(spark: SparkSession, table: str, written: dict[str, int]) -> DataFrame:
    if not written:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.schema(TOTALS_SCHEMA).parquet(*[f"{table}/v={v}/bucket={b}" for b, v in written.items()])


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """The current per-phone totals (empty when nothing was merged yet)."""
    table = table.rstrip("/")
    return _read_buckets(spark, table, _layout(spark, table)["written"])


def merge_load(spark: SparkSession, table: str, load: DataFrame, buckets: int = 64) -> bool:
    """Merge one load of landed log lines (``path, offset, line`` rows) into ``table``.

    ``buckets`` is how many a new table is dealt into; an existing one keeps its
    number.  Returns whether a new version was written.
    """
    table = table.rstrip("/")
    versions = _versions(spark, table)
    # Only the quarantine needs the text of a line, so that of valid lines isn't shuffled.
    invalid_text = F.when(~F.col("valid"), F.col("line"))
    parsed = traffic.parse_traffic_log(load).withColumns({"day": _log_day(), "line": invalid_text})
    # Copies of a line are identical rows.
    lines = parsed.distinct()
    if versions:
        # The log days a load touches are few (hours of logs, not lines), so
        # the ledger scan is pruned to those day folders.
        days = [r[0] for r in load.select(_log_day().alias("day")).distinct().collect()]
        applied = (
            spark.read.parquet(f"{table}/_lines")
            .filter(F.col("v").isin(versions) & F.col("day").isin(days))
            .select("day", *traffic.LINE_KEY)
        )
        lines = lines.join(applied, ["day", *traffic.LINE_KEY], "left_anti")
    new_lines = checkpointed(lines)
    if new_lines.isEmpty():
        return False
    # A merge that failed part-way leaves folders of its version behind; the
    # next merge takes a number above every folder present.
    present = [int(n[2:]) for n in fs.list_children(spark, table, directories=True) if n[2:].isdigit()]
    version = max([0, *versions, *present]) + 1
    delta = traffic.traffic_totals(new_lines.filter("valid").withColumn("total_flow", F.col("up_flow") + F.col("down_flow")))
    layout = _layout(spark, table)
    buckets = layout["buckets"] or buckets
    bucket = F.pmod(F.xxhash64("phone"), F.lit(buckets)).cast("int").alias("bucket")
    delta = checkpointed(delta.select("*", bucket))
    # At most one row for each bucket.
    touched = [str(r[0]) for r in delta.select("bucket").distinct().collect()]
    current = _read_buckets(spark, table, {b: v for b, v in layout["written"].items() if b in touched})
    merged = current.unionByName(delta.drop("bucket")).groupBy("phone").agg(*[F.sum(c).alias(c) for c in TOTALS_SCHEMA.names[1:]])
    merged.select("*", bucket).repartition("bucket").write.mode("errorifexists").partitionBy("bucket").parquet(f"{table}/v={version}")
    new_lines.select("day", *traffic.LINE_KEY).write.mode("errorifexists").partitionBy("day").parquet(
        f"{table}/_lines/v={version}"
    )
    traffic.invalid_lines(new_lines).write.mode("errorifexists").parquet(f"{table}/_quarantine/v={version}")
    written = layout["written"] | dict.fromkeys(touched, version)
    fs.write_marker(spark, f"{table}/_commits/{version}", json.dumps({"buckets": buckets, "written": written}))
    return True
