"""Streaming traffic jobs: landed log lines are read as they arrive and the
results are kept current in tables that survive restarts.

Sources are folders into which landed log lines arrive as Parquet files of
``path, offset, line, received_at`` rows; Spark's file source remembers in its
checkpoint which files it has read, so a restarted query neither skips nor
rereads a file.

A line that lands twice is dropped by streaming de-duplication on
``(path, offset)``.  By default the de-duplication state keeps every line key
it has seen (in the RocksDB state store), so a copy counts once however late
it arrives.  A ``dedup_horizon`` bounds that state instead: a watermark on
processing time (never on the log's own clock, so no late line is ever
dropped) lets keys older than the horizon expire, and a copy arriving later
than that would count again.

Aggregations keep their running state in Spark's state store and emit the
changed keys of each micro-batch ("update" mode) into a keyed table (see
``linemill.streaming.tables``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from linemill.functions.parsing import log_hour_from_path
from linemill.functions.routing import phone_route
from linemill.operators import traffic
from linemill.operators.ordering import top_n
from linemill.streaming import tables

FLOW_LOG_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("phone", T.StringType()),
        T.StructField("up_flow", T.LongType()),
        T.StructField("down_flow", T.LongType()),
        T.StructField("total_flow", T.LongType()),
    ]
)

TYPED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("phone", T.StringType()),
        T.StructField("up_flow", T.LongType()),
        T.StructField("down_flow", T.LongType()),
        T.StructField("total_flow", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("offset", T.LongType()), T.StructField("line", T.StringType())]
)

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        T.StructField("route", T.IntegerType()),
        T.StructField("lines", T.LongType()),
        T.StructField("up_flow", T.LongType()),
        T.StructField("down_flow", T.LongType()),
        T.StructField("total_flow", T.LongType()),
    ]
)

ALERTS_SCHEMA = T.StructType([T.StructField("phone", T.StringType()), T.StructField("used_flow", T.LongType())])

TOP_PHONES_SCHEMA = T.StructType(
    [T.StructField("position", T.LongType()), *TOTALS_SCHEMA.fields]
)

@dataclass
class StreamOptions:
    """Where a streaming job reads, writes and keeps its progress.

    ``files_per_batch`` bounds how many landed files one micro-batch takes;
    ``available_now`` processes everything landed so far and then stops (for
    scheduled runs); otherwise the query runs until stopped.
    ``dedup_horizon`` (for example ``"7 days"``) bounds the de-duplication
    state to keys seen within that much processing time; ``None`` keeps all.
    """

    landing: str
    checkpoint: str
    files_per_batch: int = 1000
    available_now: bool = False
    dedup_horizon: str | None = None


def read_landed_log(spark: SparkSession, opts: StreamOptions) -> DataFrame:
    """Landed log lines as a stream, in landing (file arrival) order."""
    return (
        spark.readStream.schema(FLOW_LOG_SCHEMA)
        .option("maxFilesPerTrigger", opts.files_per_batch)
        .parquet(opts.landing)
    )


def _distinct_lines(stream: DataFrame, horizon: str | None) -> DataFrame:
    if horizon is None:
        return stream.dropDuplicates(traffic.LINE_KEY)
    return (
        stream.withColumn("_seen_at", F.current_timestamp())
        .withWatermark("_seen_at", horizon)
        .dropDuplicatesWithinWatermark(traffic.LINE_KEY)
        .drop("_seen_at")
    )


def _start(writer, opts: StreamOptions, name: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{opts.checkpoint.rstrip('/')}/{name}")
    if opts.available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _parsed_distinct(spark: SparkSession, opts: StreamOptions) -> DataFrame:
    parsed = traffic.parse_traffic_log(read_landed_log(spark, opts), keep=("received_at",))
    return _distinct_lines(parsed, opts.dedup_horizon)


def start_quarantine(spark: SparkSession, opts: StreamOptions, quarantine: str) -> StreamingQuery:
    """Append each invalid landed line once to the ``quarantine`` table."""
    bad = _parsed_distinct(spark, opts).filter(~F.col("valid")).select("path", "offset", "line")
    return _start(bad.writeStream.foreachBatch(tables.batch_writer(quarantine)), opts, "quarantine")


def start_log_ingest(
    spark: SparkSession, opts: StreamOptions, typed_table: str, quarantine: str | None = None
) -> StreamingQuery:
    """Append each valid landed line once, typed, to ``typed_table``.

    With ``quarantine`` the same query also appends each invalid line once to
    that table, so the landed files are read and parsed a single time.
    """
    lines = _parsed_distinct(spark, opts).select(
        "path",
        "offset",
        "valid",
        "phone",
        "up_flow",
        "down_flow",
        (F.col("up_flow") + F.col("down_flow")).alias("total_flow"),
        "received_at",
        F.when(~F.col("valid"), F.col("line")).alias("line"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch feeds two tables; keep it instead of running it twice.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK) if quarantine else batch
        try:
            tables.write_batch(batch.filter("valid").select(*TYPED_LINES_SCHEMA.fieldNames()), typed_table, batch_id)
            if quarantine:
                tables.write_batch(
                    batch.filter(~F.col("valid")).select(*QUARANTINE_SCHEMA.fieldNames()), quarantine, batch_id
                )
        finally:
            if quarantine:
                batch.unpersist()

    return _start(lines.writeStream.foreachBatch(write), opts, "ingest")


def _valid_records(spark: SparkSession, opts: StreamOptions) -> DataFrame:
    return _parsed_distinct(spark, opts).filter("valid").select("path", "offset", "phone", "up_flow", "down_flow")


def _phone_totals(records: DataFrame) -> DataFrame:
    return (
        records.groupBy("phone")
        .agg(F.sum("up_flow").alias("up_flow"), F.sum("down_flow").alias("down_flow"))
        .withColumn("total_flow", F.col("up_flow") + F.col("down_flow"))
    )


def start_phone_totals(
    spark: SparkSession, opts: StreamOptions, totals_table: str, quarantine: str | None = None
) -> StreamingQuery:
    """Keep per-phone totals current in the keyed table ``totals_table``.

    With ``quarantine`` the same query also appends each invalid line once to
    that table: invalid lines travel through the aggregation keyed by their
    ``(path, offset)`` (they arrive de-duplicated, so each is emitted once),
    and the landed files are read a single time.
    """
    if quarantine is None:
        totals = _phone_totals(_valid_records(spark, opts))
        return _start(
            totals.writeStream.outputMode("update").foreachBatch(tables.batch_writer(totals_table, ["phone"])),
            opts,
            "phone_totals",
        )
    lines = _parsed_distinct(spark, opts)
    valid = F.col("valid")
    keyed = lines.select(
        valid.alias("valid"),
        F.when(valid, F.col("phone")).alias("phone"),
        F.when(~valid, F.col("path")).alias("bad_path"),
        F.when(~valid, F.col("offset")).alias("bad_offset"),
        F.when(~valid, F.col("line")).alias("bad_line"),
        "up_flow",
        "down_flow",
    )
    grouped = keyed.groupBy("valid", "phone", "bad_path", "bad_offset", "bad_line").agg(
        F.sum(F.when(valid, F.col("up_flow"))).alias("up_flow"),
        F.sum(F.when(valid, F.col("down_flow"))).alias("down_flow"),
    )

    def write(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good = changed.filter("valid").select(
                "phone", "up_flow", "down_flow", (F.col("up_flow") + F.col("down_flow")).alias("total_flow")
            )
            tables.write_batch(good, totals_table, batch_id, ["phone"])
            bad = changed.filter(~F.col("valid")).select(
                F.col("bad_path").alias("path"), F.col("bad_offset").alias("offset"), F.col("bad_line").alias("line")
            )
            tables.write_batch(bad, quarantine, batch_id)
        finally:
            changed.unpersist()

    return _start(grouped.writeStream.outputMode("update").foreachBatch(write), opts, "phone_totals")


def start_hourly_totals(spark: SparkSession, opts: StreamOptions, hourly_table: str) -> StreamingQuery:
    """Keep lines and traffic per (log hour, route) current in ``hourly_table``.

    No watermark bounds the hours: a file landing days late still updates its
    hour, which is rewritten in the next micro-batch.  The state holds one row
    per hour and route.
    """
    keyed = _valid_records(spark, opts).select(
        log_hour_from_path("path").alias("hour"), phone_route("phone").alias("route"), "up_flow", "down_flow"
    )
    hourly = (
        keyed.groupBy("hour", "route")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("up_flow").alias("up_flow"),
            F.sum("down_flow").alias("down_flow"),
        )
        .withColumn("total_flow", F.col("up_flow") + F.col("down_flow"))
    )
    return _start(
        hourly.writeStream.outputMode("update").foreachBatch(tables.batch_writer(hourly_table, ["hour", "route"])), opts, "hourly"
    )


def start_top_phones(spark: SparkSession, opts: StreamOptions, top_table: str, n: int = 10) -> StreamingQuery:
    """Keep the n phones with the most traffic in ``top_table``.

    Per-phone totals live in the state store and each micro-batch emits only
    the phones it changed ("update" mode).  Totals never decrease, so the new
    first n are among the previous first n and the first n of the changed
    phones: each batch ranks at most 2n rows and writes the list, never
    rescanning all phones.
    """
    totals = _phone_totals(_valid_records(spark, opts))

    def merge_top(changed: DataFrame, batch_id: int) -> None:
        session = changed.sparkSession
        previous = tables.read_batch_before(session, top_table, batch_id, TOP_PHONES_SCHEMA).drop("position")
        # A phone of the previous list that changed appears twice; its new
        # total is the larger (or equal, with equal parts), so keep that one.
        candidates = previous.unionByName(
            top_n(changed.select(*TOTALS_SCHEMA.fieldNames()), traffic.totals_order(), n).drop("position")
        )
        latest = candidates.groupBy("phone").agg(
            F.max(F.struct("total_flow", "up_flow", "down_flow")).alias("v")
        ).select("phone", "v.up_flow", "v.down_flow", "v.total_flow")
        best = top_n(latest, traffic.totals_order(), n).select(*TOP_PHONES_SCHEMA.fieldNames())
        tables.write_batch(best, top_table, batch_id)

    return _start(totals.writeStream.outputMode("update").foreachBatch(merge_top), opts, "top")


def start_quota_alerts(spark: SparkSession, opts: StreamOptions, alerts_table: str, quota: int) -> StreamingQuery:
    """Append one alert to ``alerts_table`` for each phone whose traffic exceeds ``quota`` bytes.

    It is raised in the micro-batch in which the phone passes its quota, with the traffic
    counted until then, and never changes.  Totals live in the state store; of the phones
    that a batch changed, those above the quota are compared with the alerts raised before.
    """
    totals = _phone_totals(_valid_records(spark, opts)).select("phone", F.col("total_flow").alias("used_flow"))

    def alert(changed: DataFrame, batch_id: int) -> None:
        raised = read_quota_alerts(changed.sparkSession, alerts_table)
        new = changed.filter(F.col("used_flow") > quota).join(raised, "phone", "left_anti")
        tables.write_batch(new, alerts_table, batch_id, ["phone"])

    return _start(totals.writeStream.outputMode("update").foreachBatch(alert), opts, "quota_alerts")


def read_quota_alerts(spark: SparkSession, alerts_table: str) -> DataFrame:
    return tables.read_latest(spark, alerts_table, ["phone"], ALERTS_SCHEMA)


def read_phone_totals(spark: SparkSession, totals_table: str) -> DataFrame:
    return tables.read_latest(spark, totals_table, ["phone"], TOTALS_SCHEMA)


def read_hourly_totals(spark: SparkSession, hourly_table: str) -> DataFrame:
    return tables.read_latest(spark, hourly_table, ["hour", "route"], HOURLY_SCHEMA)


def read_typed_lines(spark: SparkSession, typed_table: str) -> DataFrame:
    return tables.read_appended(spark, typed_table, TYPED_LINES_SCHEMA)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return tables.read_appended(spark, quarantine, QUARANTINE_SCHEMA)


def read_top_phones(spark: SparkSession, top_table: str) -> DataFrame:
    return tables.read_last_batch(spark, top_table, TOP_PHONES_SCHEMA)
