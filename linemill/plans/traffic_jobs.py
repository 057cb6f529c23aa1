"""Traffic jobs over the landed log (``flow_log``) and exported summaries
(``flow_summary``).

Every job takes the folder holding the input tables; jobs that write files also
take output locations and default to new folders under the session's work
area.  Jobs with a file output return what they wrote, read back, so the
caller sees the delivered result rather than a recomputation.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.parsing import log_hour_from_path
from linemill.functions.routing import phone_route
from linemill.functions.text import split_fields
from linemill.operators import clustering, sketches, traffic, words
from linemill.operators.ordering import number_rows, top_k_per_group, top_n
from linemill.operators.skew import broadcast_if_few
from linemill.plans.common import new_output_folder, output_location, write_quarantine
from linemill.session import checkpointed
from linemill.sources.delimited import read_delimited_text, write_delimited_text, write_routed_text
from linemill.sources.text import read_lines, scan_text_files

SUMMARY_FIELDS = ["phone", "up_flow", "down_flow", "total_flow"]


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, tables_dir, "flow_log")


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, tables_dir, "flow_summary")


@contextmanager
def _parsed_once(log: DataFrame):
    """The log's distinct lines parsed once and kept (on executor disk) while a
    job writes several outputs from them; lost blocks are recomputed."""
    tagged = traffic.tagged_lines(log).persist(StorageLevel.DISK_ONLY)
    try:
        yield tagged
    finally:
        tagged.unpersist()


def read_summary_text(spark: SparkSession, folder: str, with_offset: bool = False) -> DataFrame:
    """Read tab-separated ``phone, up, down, total`` lines back into typed rows.

    Also returns the written ``path`` (and with ``with_offset`` the byte
    ``offset``) of each line so callers can check the written order.  Route
    folders (``route=<n>``) become a ``route`` column.
    """
    lines = scan_text_files(spark, folder, with_offset=with_offset)
    if not with_offset:
        lines = lines.withColumn("offset", F.lit(None).cast("long"))
    f = split_fields(F.col("line"), "\t")
    # Empty trailing fields are never written: up, down and total are numbers.
    out = lines.select(
        "path",
        "offset",
        F.element_at(f, 1).alias("phone"),
        F.element_at(f, 2).cast("long").alias("up_flow"),
        F.element_at(f, 3).cast("long").alias("down_flow"),
        F.element_at(f, 4).cast("long").alias("total_flow"),
    )
    route = F.regexp_extract("path", r"(?:^|/)route=([0-9]+)/", 1)
    return out.withColumn("route", F.when(route != "", route.cast("int")))


def flow_sum_job(spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Total upload and download per phone from the raw log.

    Writes tab-separated ``phone, up, down, total`` lines in byte order of
    phone to ``output`` (refused if it exists) and the invalid lines to
    ``quarantine``.  Returns the written rows.
    """
    output = output_location(spark, output, "flow-sum")
    quarantine = quarantine or output.rstrip("/") + "_quarantine"
    with _parsed_once(_log(spark, tables_dir)) as tagged:
        totals = traffic.traffic_totals(traffic.records_of(tagged))
        write_delimited_text(totals, output, SUMMARY_FIELDS, order_by=[F.col("phone").asc()])
        write_quarantine(traffic.rejected_of(tagged), quarantine)
    return read_summary_text(spark, output).select(*SUMMARY_FIELDS)


def flow_sum_routed_job(
    spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Per-phone totals delivered as one output folder per phone route.

    ``<output>/route=<n>/`` holds route n's lines in byte order of phone; a
    route without phones has no folder.  Returns the written rows with their
    route.
    """
    output = output_location(spark, output, "flow-sum-routed")
    quarantine = quarantine or output.rstrip("/") + "_quarantine"
    with _parsed_once(_log(spark, tables_dir)) as tagged:
        totals = traffic.with_route(traffic.traffic_totals(traffic.records_of(tagged)))
        write_routed_text(totals, output, "route", SUMMARY_FIELDS, order_by=[F.col("phone").asc()])
        write_quarantine(traffic.rejected_of(tagged), quarantine)
    return read_summary_text(spark, output).select(*SUMMARY_FIELDS, "route")


def flow_log_parse(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed records of the valid log lines, one per ``(path, offset)``; invalid
    lines go to ``quarantine`` once each."""
    quarantine = output_location(spark, quarantine, "flow-log-quarantine")
    # Parsed once into the checkpoint directory: the quarantine is written from
    # it and the returned records are read from it.
    tagged = checkpointed(traffic.tagged_lines(_log(spark, tables_dir)))
    write_quarantine(traffic.rejected_of(tagged), quarantine)
    return traffic.records_of(tagged).select("path", "offset", *SUMMARY_FIELDS)


def phone_route_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every phone of the valid log lines with its route."""
    records = traffic.traffic_records(_log(spark, tables_dir))
    return records.select("phone").distinct().select("phone", phone_route("phone").alias("route"))


def flow_hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and traffic per log hour and route; late files count in their log hour."""
    return traffic.hourly_route_totals(traffic.traffic_records(_log(spark, tables_dir)))


def flow_route_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones, lines and traffic per route, to show how uneven the routes are."""
    return traffic.route_totals(traffic.traffic_records(_log(spark, tables_dir)))


def flow_top_n_per_route(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k phones with the most traffic in each route."""
    totals = traffic.with_route(traffic.traffic_totals(traffic.traffic_records(_log(spark, tables_dir))))
    ranked = top_k_per_group(totals, ["route"], traffic.totals_order(), k, name="position")
    return ranked.select("route", F.col("position").cast("long").alias("position"), *SUMMARY_FIELDS)


def flow_summary_parse(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Valid exported summary lines with the total recomputed; invalid lines go to ``quarantine``."""
    quarantine = output_location(spark, quarantine, "flow-summary-quarantine")
    parsed = traffic.parse_traffic_summary(_summary(spark, tables_dir))
    write_quarantine(parsed.filter(~F.col("valid")).select("path", "offset", "line"), quarantine)
    return parsed.filter("valid").select("path", "offset", *SUMMARY_FIELDS)


def flow_summary_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported lines whose stored total is missing or differs from upload plus download."""
    return traffic.summary_mismatches(_summary(spark, tables_dir))


def flow_sort_job(spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """All valid exported rows sorted by total descending (then phone, upload).

    Writes the sorted lines to ``output`` and returns the rows with their
    ``position`` in that order.
    """
    output = output_location(spark, output, "flow-sort")
    quarantine = quarantine or output.rstrip("/") + "_quarantine"
    parsed = traffic.parse_traffic_summary(_summary(spark, tables_dir))
    write_quarantine(parsed.filter(~F.col("valid")).select("path", "offset", "line"), quarantine)
    rows = parsed.filter("valid").select(*SUMMARY_FIELDS)
    numbered = number_rows(rows, traffic.summary_order())
    write_delimited_text(numbered.sortWithinPartitions("position"), output, SUMMARY_FIELDS)
    return numbered.select("position", *SUMMARY_FIELDS)


def flow_sort_routed_job(
    spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Exported rows routed by phone prefix, each route sorted by total descending.

    ``<output>/route=<n>/`` holds route n's lines in position order.
    """
    output = output_location(spark, output, "flow-sort-routed")
    quarantine = quarantine or output.rstrip("/") + "_quarantine"
    parsed = traffic.parse_traffic_summary(_summary(spark, tables_dir))
    write_quarantine(parsed.filter(~F.col("valid")).select("path", "offset", "line"), quarantine)
    rows = traffic.with_route(parsed.filter("valid").select(*SUMMARY_FIELDS))
    numbered = number_rows(rows, traffic.summary_order(), group_by=["route"])
    write_routed_text(numbered, output, "route", SUMMARY_FIELDS, order_by=[F.col("position").asc()])
    return numbered.select("route", "position", *SUMMARY_FIELDS)


def flow_top_n_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n exported rows with the largest recomputed totals."""
    rows = traffic.summary_records(_summary(spark, tables_dir)).select(*SUMMARY_FIELDS)
    return top_n(rows, traffic.summary_order(), n).select("position", *SUMMARY_FIELDS)


def delimited_text_sink(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write valid summary rows as plain tab-separated text and read the lines back."""
    output = output_location(spark, output, "summary-text")
    rows = traffic.summary_records(_summary(spark, tables_dir)).select(*SUMMARY_FIELDS)
    write_delimited_text(rows, output, SUMMARY_FIELDS)
    return scan_text_files(spark, output, with_offset=False).select("line")


def flow_folder_report_job(
    spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """From a folder of raw log files to a ranking of phones by total traffic in each route.

    Two jobs, the second one reading what the first wrote: ``<output>/summary/``
    holds ``phone, up, down, total`` lines in byte order of phone, and
    ``<output>/ranking/route=<n>/`` those of route n, largest total first.  Invalid
    log lines go to ``quarantine`` with their file and offset.  Refuses an existing ``output``.
    """
    output = new_output_folder(spark, output, "flow-report")
    summary, quarantine = f"{output}/summary", quarantine or f"{output}_quarantine"
    flow_sum_job(spark, tables_dir, summary, quarantine)
    return flow_sort_routed_job(spark, summary, f"{output}/ranking", f"{quarantine}_summary")


def flow_site_report_job(
    spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Traffic and number of phones of every web host, to see which sites fill the network.

    Writes ``host, phones, lines, up, down, total`` lines to ``output`` (refused if it
    exists), most traffic first, and invalid lines to ``quarantine``.  Returns the written rows.
    """
    output = new_output_folder(spark, output, "flow-sites")
    log = _log(spark, tables_dir)
    write_quarantine(traffic.invalid_log_lines(log), quarantine or f"{output}_quarantine")
    columns = {"host": "string"} | dict.fromkeys(["phones", "lines", "up_flow", "down_flow", "total_flow"], "long")
    write_delimited_text(traffic.site_totals(log), output, list(columns), order_by=[F.col("total_flow").desc(), "host"])
    return read_delimited_text(spark, output, columns)


def flow_log_compact_job(spark: SparkSession, landing: str, output: str | None = None) -> DataFrame:
    """Compact a folder of landed log files into one text file for each log hour.

    The hour is the one in a file's path (``dt=<date>/hr=<hour>``), whenever it landed.  Of files
    of one hour with the same lines, only the one with the smallest path is taken.  The file below
    ``<output>/dt=<date>/hr=<hour>/`` holds the lines of all others unchanged, file after file in
    path order; files that name no hour go to ``dt=none/hr=none``.  Refuses an existing ``output``.

    Returns ``hour, position, line`` for each written line, ``position`` counting from 1 in every hour.
    An hour is written by one task, as it becomes one file, but sorted on disk.
    """
    output = new_output_folder(spark, output, "flow-hours")
    # Never null: the writer would sort again by columns that can be, and lose the order of lines.
    part = lambda pattern: F.coalesce(F.nullif(F.regexp_extract("path", pattern, 1), F.lit("")), F.lit("none"))
    # Kept on executor disk, as finding second deliveries and writing need every line again.
    lines = scan_text_files(spark, landing).select("path", "offset", "line").persist(StorageLevel.DISK_ONLY)
    try:
        delivered_twice = checkpointed(words.duplicate_files(lines, within=log_hour_from_path("path")).select("path"))
        kept = lines.join(broadcast_if_few(delivered_twice), "path", "left_anti").withColumns(
            {"dt": part(r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/hr="), "hr": part(r"dt=[0-9-]{10}/hr=([0-9]{2})")}
        )
        ordered = kept.repartition("dt", "hr").sortWithinPartitions("dt", "hr", "path", "offset")
        ordered.select("dt", "hr", F.col("line").alias("value")).write.partitionBy("dt", "hr").text(output)
    finally:
        lines.unpersist()
    written = words.line_numbers(scan_text_files(spark, output).select("path", "offset", "line"))
    return written.select(log_hour_from_path("path").alias("hour"), (F.col("line_no") + 1).alias("position"), "line")


def flow_usage_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each phone's traffic in the log next to that of earlier summaries, to find new, lost, growing and shrinking phones."""
    return traffic.usage_change(traffic.traffic_records(_log(spark, tables_dir)), traffic.summary_records(_summary(spark, tables_dir)))


def approx_distinct_phones_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct phones per route (64 HyperLogLog++ sketches per route, about 0.25% standard error).

    Lines that landed twice stay in: they can't change a distinct count.
    """
    records = traffic.with_route(traffic.parse_traffic_log(_log(spark, tables_dir)).filter("valid"))
    return sketches.approx_distinct(records, "phone", ("route",), name="phones_estimate")


# Quantiles of per-phone total traffic reported by the quantile job.
TOTAL_FLOW_QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_flow_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of per-phone total traffic (rank error at most N/20000)."""
    totals = traffic.traffic_totals(traffic.traffic_records(_log(spark, tables_dir)))
    return sketches.approx_quantiles(totals, "total_flow", TOTAL_FLOW_QUANTILES)


def approx_top_phones(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Phones carrying at least ``share`` of all traffic, from per-task Misra-Gries summaries."""
    records = traffic.traffic_records(_log(spark, tables_dir))
    return sketches.heavy_hitters(records, "phone", "total_flow", share, share / 10, name="flow_estimate")


def phone_usage_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Phones grouped into k usage profiles by their upload and download volumes."""
    totals = traffic.traffic_totals(traffic.traffic_records(_log(spark, tables_dir)))
    return clustering.usage_clusters(totals, k=k)


def flow_status_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and traffic per status code and route, to see how much traffic failed requests carry."""
    return traffic.status_route_totals(_log(spark, tables_dir))


def flow_late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed log files that arrived more than an hour after their log hour closed, with their delay."""
    return traffic.late_files(_log(spark, tables_dir))


def flow_daily_phone_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic per phone and log day (from the file's path), for day-level billing and trends."""
    records = traffic.traffic_records(_log(spark, tables_dir))
    log_date = F.regexp_extract("path", r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date")
    return records.groupBy(log_date.alias("log_date"), "phone").agg(
        *[F.sum(c).alias(c) for c in ("up_flow", "down_flow", "total_flow")]
    )
