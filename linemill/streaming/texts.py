"""Streaming word count: counts kept current as lines of text arrive.

Lines arrive as Parquet files of ``path, offset, line`` rows in a landing
folder.  The running count of every word lives in Spark's state store; each
micro-batch writes the words whose count changed to a keyed table, so the
table always holds the counts of everything read so far, whatever the batch
boundaries, and a restart resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from linemill.operators.words import words
from linemill.streaming import tables

TEXT_LINES_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("offset", T.LongType()), T.StructField("line", T.StringType())]
)
WORD_COUNTS_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def start_word_counts(
    spark: SparkSession,
    landing: str,
    counts_table: str,
    checkpoint: str,
    files_per_batch: int = 1000,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep ``word, count`` over all arrived lines current in ``counts_table``."""
    lines = spark.readStream.schema(TEXT_LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    counts = words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(tables.batch_writer(counts_table, ["word"]))
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/word_counts")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_word_counts(spark: SparkSession, counts_table: str) -> DataFrame:
    return tables.read_latest(spark, counts_table, ["word"], WORD_COUNTS_SCHEMA)
