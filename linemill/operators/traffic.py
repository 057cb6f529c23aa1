"""Phone traffic: parsing landed log lines, per-phone totals and routing.

A landed line is identified by ``(path, offset)``; a row loaded twice is the
same line and counts once.  Lines are parsed before de-duplication so that only
the narrow typed record (not the raw line with its long host names) is
shuffled.  Copies of a line are identical rows, so de-duplication is a
``distinct`` over the typed record: a hash aggregate with no aggregate buffers,
pre-aggregated in every task.  Per-phone sums are ordinary aggregates that Spark pre-aggregates in
every task, so a phone carrying a tenth of all lines costs one partial row per
task in the shuffle.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.parsing import log_hour_from_path, traffic_log_record, traffic_summary_record
from linemill.functions.routing import phone_route

LINE_KEY = ["path", "offset"]
TOTALS_COLUMNS = ["phone", "up_flow", "down_flow", "total_flow"]


def parse_traffic_log(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tag every landed line with its parsed record.

    Columns: ``path, offset, line, valid, phone, up_flow, down_flow`` and any
    extra ``keep`` columns.  Nothing is de-duplicated here.
    """
    rec = traffic_log_record("line")
    return log.select(
        "path",
        "offset",
        "line",
        *keep,
        F.coalesce(rec["valid"], F.lit(False)).alias("valid"),
        rec["phone"].alias("phone"),
        rec["up_flow"].alias("up_flow"),
        rec["down_flow"].alias("down_flow"),
    )


def traffic_records(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid traffic lines, one row per distinct ``(path, offset)``.

    Columns: ``path, offset, phone, up_flow, down_flow, total_flow`` plus ``keep``.
    """
    parsed = parse_traffic_log(log, keep).filter("valid")
    return (
        parsed.select(*LINE_KEY, "phone", "up_flow", "down_flow", *keep)
        .distinct()
        .withColumn("total_flow", F.col("up_flow") + F.col("down_flow"))
    )


def tagged_lines(log: DataFrame) -> DataFrame:
    """Every distinct landed line, parsed once: ``path, offset, valid, phone,
    up_flow, down_flow, line``, where ``line`` is kept only for invalid lines.

    Jobs that need both the records and the rejected lines read this once
    instead of scanning and parsing the raw log twice.
    """
    parsed = parse_traffic_log(log)
    return parsed.select(
        *LINE_KEY,
        "valid",
        "phone",
        "up_flow",
        "down_flow",
        F.when(~F.col("valid"), F.col("line")).alias("line"),
    ).distinct()


def records_of(tagged: DataFrame) -> DataFrame:
    """Valid records from ``tagged_lines``."""
    return tagged.filter("valid").select(*LINE_KEY, "phone", "up_flow", "down_flow").withColumn(
        "total_flow", F.col("up_flow") + F.col("down_flow")
    )


def rejected_of(tagged: DataFrame) -> DataFrame:
    """Invalid lines (``path, offset, line``) from ``tagged_lines``."""
    return tagged.filter(~F.col("valid")).select(*LINE_KEY, "line")


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Lines that failed validation, each once: ``path, offset, line``."""
    return parsed.filter(~F.col("valid")).select(*LINE_KEY, "line").distinct()


def invalid_log_lines(log: DataFrame) -> DataFrame:
    """Invalid traffic log lines, each once, for the quarantine."""
    return invalid_lines(parse_traffic_log(log))


def traffic_totals(records: DataFrame) -> DataFrame:
    """Per-phone sums of upload and download, and their total."""
    return (
        records.groupBy("phone")
        .agg(F.sum("up_flow").alias("up_flow"), F.sum("down_flow").alias("down_flow"))
        .withColumn("total_flow", F.col("up_flow") + F.col("down_flow"))
    )


def with_route(df: DataFrame, phone_col: str = "phone") -> DataFrame:
    """Add ``route`` (0 to 4) from the phone prefix."""
    return df.withColumn("route", phone_route(phone_col))


def hourly_route_totals(records: DataFrame) -> DataFrame:
    """Lines and traffic per log hour (from the path) and route."""
    keyed = records.select(
        log_hour_from_path("path").alias("hour"), phone_route("phone").alias("route"), "up_flow", "down_flow"
    )
    return (
        keyed.groupBy("hour", "route")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("up_flow").alias("up_flow"),
            F.sum("down_flow").alias("down_flow"),
        )
        .withColumn("total_flow", F.col("up_flow") + F.col("down_flow"))
    )


def status_route_totals(log: DataFrame) -> DataFrame:
    """Lines and traffic per status field and route over distinct valid lines."""
    rec = traffic_log_record("line")
    parsed = log.select(
        *LINE_KEY,
        rec["valid"].alias("valid"),
        rec["phone"].alias("phone"),
        rec["up_flow"].alias("up_flow"),
        rec["down_flow"].alias("down_flow"),
        rec["status"].alias("status"),
    )
    lines = parsed.filter("valid").drop("valid").distinct()
    return (
        lines.groupBy("status", phone_route("phone").alias("route"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("up_flow").alias("up_flow"),
            F.sum("down_flow").alias("down_flow"),
        )
        .withColumn("total_flow", F.col("up_flow") + F.col("down_flow"))
    )


def site_totals(log: DataFrame) -> DataFrame:
    """``host, phones, lines, up_flow, down_flow, total_flow`` of every web host in distinct valid lines.

    Hosts that differ only in the case of ASCII letters are one; lines without a host
    count for the empty one.  Phones are counted from the sums per host and phone,
    so those of a host that everyone visits are never gathered in one task.
    """
    rec = traffic_log_record("line")
    host = F.translate(rec["host"], ascii_uppercase, ascii_lowercase)
    parsed = log.select(*LINE_KEY, host.alias("host"), *[rec[c].alias(c) for c in ("valid", "phone", "up_flow", "down_flow")])
    flows = [F.sum(c).alias(c) for c in ("up_flow", "down_flow")]
    per_phone = parsed.filter("valid").distinct().groupBy("host", "phone").agg(F.count(F.lit(1)).alias("lines"), *flows)
    sites = per_phone.groupBy("host").agg(F.count(F.lit(1)).alias("phones"), F.sum("lines").alias("lines"), *flows)
    return sites.withColumn("total_flow", F.col("up_flow") + F.col("down_flow"))


def late_files(log: DataFrame, grace_seconds: int = 3600) -> DataFrame:
    """Landed files that arrived more than ``grace_seconds`` after their log hour closed.

    One row per file path with a known arrival: ``path, hour, received_at,
    delay_seconds`` (whole seconds from the end of the log hour to the arrival)
    and ``lines`` (its
    distinct line offsets, valid or not).  Files without an arrival time are
    left out.
    """
    per_file = (
        log.filter(F.col("received_at").isNotNull())
        .groupBy("path")
        .agg(F.min("received_at").alias("received_at"), F.count_distinct("offset").alias("lines"))
    )
    hour = log_hour_from_path("path")
    delay = F.unix_timestamp("received_at") - (F.unix_timestamp(hour) + F.lit(3600))
    return (
        per_file.select("path", hour.alias("hour"), "received_at", delay.cast("long").alias("delay_seconds"), "lines")
        .filter(F.col("delay_seconds") > grace_seconds)
    )


def route_totals(records: DataFrame) -> DataFrame:
    """Distinct phones, lines and traffic per route.

    Phones are counted exactly from the per-phone totals, which are first
    reduced per (route, phone) with partial aggregation, so no route's phones
    are gathered into one task.
    """
    per_phone = (
        with_route(records)
        .groupBy("route", "phone")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("up_flow").alias("up_flow"), F.sum("down_flow").alias("down_flow"))
    )
    return (
        per_phone.groupBy("route")
        .agg(
            F.count(F.lit(1)).alias("phones"),
            F.sum("lines").alias("lines"),
            F.sum("up_flow").alias("up_flow"),
            F.sum("down_flow").alias("down_flow"),
        )
        .withColumn("total_flow", F.col("up_flow") + F.col("down_flow"))
    )


def parse_traffic_summary(summary: DataFrame) -> DataFrame:
    """Tag every summary export line with its parsed record.

    Columns: ``path, offset, line, valid, phone, up_flow, down_flow, total_flow,
    stored_total`` (total recomputed from upload and download).
    """
    rec = traffic_summary_record("line")
    return summary.select(
        "path",
        "offset",
        "line",
        F.coalesce(rec["valid"], F.lit(False)).alias("valid"),
        *[rec[c].alias(c) for c in ("phone", "up_flow", "down_flow", "total_flow", "stored_total")],
    )


def summary_records(summary: DataFrame) -> DataFrame:
    """Valid summary lines: ``path, offset, phone, up_flow, down_flow, total_flow``."""
    return parse_traffic_summary(summary).filter("valid").select(*LINE_KEY, *TOTALS_COLUMNS)


def summary_mismatches(summary: DataFrame) -> DataFrame:
    """Valid summary lines whose stored total is missing or differs from up + down."""
    return (
        parse_traffic_summary(summary)
        .filter(F.col("valid") & (F.col("stored_total").isNull() | (F.col("stored_total") != F.col("total_flow"))))
        .select(*LINE_KEY, "phone", "up_flow", "down_flow", "stored_total", "total_flow")
    )


def usage_change(current: DataFrame, earlier: DataFrame) -> DataFrame:
    """``phone, current_flow, earlier_flow, change`` from two sets of records with ``phone, total_flow``.

    A phone that only one of them has gets a null for the other, which counts as 0
    in ``change``.  Each record is added up under its own column, so one aggregate
    compares both sets without joining them.
    """
    none = F.lit(None).cast("long")
    rows = current.select("phone", F.col("total_flow").alias("now"), none.alias("past")).unionByName(
        earlier.select("phone", none.alias("now"), F.col("total_flow").alias("past"))
    )
    sums = rows.groupBy("phone").agg(F.sum("now").alias("current_flow"), F.sum("past").alias("earlier_flow"))
    return sums.withColumn("change", F.coalesce("current_flow", F.lit(0)) - F.coalesce("earlier_flow", F.lit(0)))


def summary_order() -> list:
    """Order of exported summary rows: largest total first, then phone and upload."""
    return [F.col("total_flow").desc(), F.col("phone").asc(), F.col("up_flow").asc()]


def totals_order() -> list:
    """Order of per-phone totals in a ranking: largest total first, then phone."""
    return [F.col("total_flow").desc(), F.col("phone").asc()]
