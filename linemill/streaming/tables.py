"""Tables that streaming jobs keep up to date, written exactly once per
micro-batch.

Each micro-batch writes its rows into a new folder of its own,
``<table>/batch_id=<n>/attempt=<id>/``, and then records the attempt in a
commit marker, ``<table>/_commits/<n>-<id>``.  A batch that Spark replays after
a failure finds its marker and writes nothing; an attempt that failed before
its marker is simply never read.  Nothing is ever overwritten or removed.

A keyed table stores, per batch, the new values of the keys that batch
changed; reading it keeps the row of the latest batch for each key.  Now and
then a batch also writes a snapshot of all current rows, so a reader needs the
last snapshot and the few batches after it, however long the stream has run.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from linemill.sources import fs

BATCH_COLUMN = "batch_id"
# Batches from one snapshot of a keyed table to the next.
SNAPSHOT_EVERY = 100


def _committed(spark: SparkSession, table: str) -> dict[int, str]:
    """Committed batches of a table, or snapshots of one, and the folder of each."""
    base = table.rstrip("/")
    out = {}
    for name in fs.list_children(spark, f"{base}/_commits", directories=False):
        batch, _, attempt = name.partition("-")
        if batch.isdigit() and attempt:
            out[int(batch)] = f"{base}/{BATCH_COLUMN}={batch}/attempt={attempt}"
    return out


def _snapshots(table: str) -> str:
    """The folder of a keyed table's snapshots, each kept like a batch."""
    return f"{table.rstrip('/')}/_snapshots"


def _write_attempt(df: DataFrame, table: str, batch_id: int) -> None:
    attempt = uuid.uuid4().hex[:12]
    base = table.rstrip("/")
    df.write.mode("errorifexists").parquet(f"{base}/{BATCH_COLUMN}={batch_id}/attempt={attempt}")
    fs.write_marker(df.sparkSession, f"{base}/_commits/{batch_id}-{attempt}")


def write_batch(df: DataFrame, table: str, batch_id: int, key: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows once; ``key`` names the key columns of a keyed table.

    A replay of a committed batch writes nothing, but runs: the query's state
    for the batch is only saved when the batch is computed.
    """
    spark = df.sparkSession
    if batch_id in _committed(spark, table):
        df.write.format("noop").mode("overwrite").save()
    else:
        _write_attempt(df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")), table, batch_id)
    if key and (batch_id + 1) % SNAPSHOT_EVERY == 0 and batch_id not in _committed(spark, _snapshots(table)):
        _write_attempt(_current_rows(spark, table, key, df.schema), _snapshots(table), batch_id)


def batch_writer(table: str, key: Sequence[str] = ()):
    """A ``foreachBatch`` function that writes each batch once."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, table, batch_id, key)

    return write


def _read(spark: SparkSession, folders: list[str], schema: StructType) -> DataFrame:
    with_batch = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    if not folders:
        return spark.createDataFrame([], with_batch)
    return spark.read.schema(with_batch).parquet(*folders)


def read_appended(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All rows appended to a table by committed batches."""
    folders = [f for _, f in sorted(_committed(spark, table).items())]
    return _read(spark, folders, schema).select(*schema.fieldNames())


def _current_rows(spark: SparkSession, table: str, key: Sequence[str], schema: StructType) -> DataFrame:
    """For each key its latest row, with the batch that wrote it."""
    snapshots = _committed(spark, _snapshots(table))
    last = max(snapshots, default=-1)
    later = [folder for batch, folder in sorted(_committed(spark, table).items()) if batch > last]
    rows = _read(spark, [snapshots[last], *later] if snapshots else later, schema)
    values = [c for c in rows.columns if c not in key]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])


def read_latest(spark: SparkSession, table: str, key: Sequence[str], schema: StructType) -> DataFrame:
    """Current rows of a keyed table: for each key, its row from the latest batch."""
    return _current_rows(spark, table, key, schema).select(*schema.fieldNames())


def read_batch_before(spark: SparkSession, table: str, batch_id: int, schema: StructType) -> DataFrame:
    """Rows of the latest committed batch before ``batch_id`` (empty when there is none).

    A replayed batch reads the same earlier output as its first attempt did.
    """
    committed = _committed(spark, table)
    earlier = [b for b in committed if b < batch_id]
    folders = [committed[max(earlier)]] if earlier else []
    return _read(spark, folders, schema).select(*schema.fieldNames())


def read_last_batch(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Rows written by the latest committed batch (for results a batch replaces whole)."""
    committed = _committed(spark, table)
    folders = [committed[max(committed)]] if committed else []
    return _read(spark, folders, schema).select(*schema.fieldNames())
