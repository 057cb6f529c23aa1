"""Streaming small-file packing: files are packed into SequenceFiles as they
arrive.

Arriving files are Parquet rows of ``path, modified_at, content`` in a landing
folder.  Each micro-batch becomes one packing run of the pack folder (see
``linemill.operators.smallfiles``); a run counts only once its index is
written, and paths already in a finished run are skipped, so a micro-batch
that Spark replays after a failure neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from linemill.operators.smallfiles import add_to_pack

SMALL_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def start_packing(
    spark: SparkSession,
    landing: str,
    pack: str,
    checkpoint: str,
    files_per_batch: int = 1000,
    available_now: bool = False,
) -> StreamingQuery:
    """Pack every arriving file into the pack folder ``pack`` exactly once."""
    arriving = spark.readStream.schema(SMALL_FILES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    def pack_batch(batch: DataFrame, batch_id: int) -> None:
        # Packing reads the batch several times (index, records, count).
        files = batch.select("path", "content").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            add_to_pack(batch.sparkSession, files, pack)
        finally:
            files.unpersist()

    writer = arriving.writeStream.foreachBatch(pack_batch).option("checkpointLocation", f"{checkpoint.rstrip('/')}/packing")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
