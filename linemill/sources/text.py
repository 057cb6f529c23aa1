"""Reading folders of text files as one row per line.

Spark's text reader gives lines but no byte offsets.  ``scan_text_files``
recovers the offset of every line from line lengths: each task adds them up
along the input splits it reads, and the splits of a file are chained by their
byte totals.  The text itself is never shuffled for it, unless the list of
splits is too long to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.functions.text import key_before, value_after
from linemill.session import checkpointed
from linemill.sources import fs
from linemill.sources.tables import read_table

# Most input splits whose places are sent to every task; with more, lines are joined to them by a shuffle.
SPLITS_BROADCAST_LIMIT = 200_000
BYTE_ORDER_MARK = "\ufeff"
_SCHEME_AND_HOST = r"\A[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
_COMPRESSED = r"\.(gz|bz2|deflate|lz4|snappy|zst)\z"


def below_folder(uri, folder_path: str):
    """The part of a file's URI or path below a folder, given by its path with a final slash."""
    return F.substr(F.regexp_replace(uri, _SCHEME_AND_HOST, ""), F.lit(len(folder_path) + 1))


def decode_uri_path(col):
    """Undo URL encoding of a path; a literal '+' stays '+'."""
    return F.url_decode(F.replace(col, F.lit("+"), F.lit("%2B")))


def _splits(lines: DataFrame) -> DataFrame:
    """``file_uri, block_start, split_start, marked``: where each split's lines begin among those of its file.

    Spark's reader drops a byte-order mark.  A file that had one (``marked``) is
    3 bytes longer than its lines, or 2 if no LF ends the last of them.
    """
    splits = lines.groupBy("file_uri", "block_start").agg(F.sum("nbytes").alias("nbytes"), F.max("file_size").alias("file_size"))
    file = Window.partitionBy("file_uri")
    earlier = file.orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    missing = F.col("file_size") - F.sum("nbytes").over(file)
    return splits.select(
        "file_uri",
        "block_start",
        F.coalesce(F.sum("nbytes").over(earlier), F.lit(0)).alias("split_start"),
        (missing.between(2, 3) & ~F.col("file_uri").rlike(_COMPRESSED)).alias("marked"),
    )


def _add_position(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Appends ``position``, the bytes of the lines before each one in its split; a task reads splits in order."""
    split, read = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        uri, block = batch.column("file_uri"), batch.column("block_start")
        changes = pc.or_(pc.not_equal(uri[1:], uri[:-1]), pc.not_equal(block[1:], block[:-1]))
        starts = np.append((uri[0].as_py(), block[0].as_py()) != split, changes.to_numpy(zero_copy_only=False))
        sizes = batch.column("nbytes").to_numpy()
        before = read + np.cumsum(sizes) - sizes
        position = before - np.maximum.accumulate(np.where(starts, before, 0))
        split, read = (uri[-1].as_py(), block[-1].as_py()), int(position[-1] + sizes[-1])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(position)], [*batch.schema.names, "position"])


def scan_text_files(spark: SparkSession, folder: str, with_offset: bool = True) -> DataFrame:
    """One row per line of every file under ``folder`` (searched recursively).

    Lines end at LF only; a carriage return before it stays in the line, and so
    does a byte-order mark at the start of a file that isn't compressed.
    Columns: ``path`` (relative to ``folder``) and ``line``; ``with_offset`` adds
    ``offset`` (byte position of the line's first byte in its file) and
    ``received_at`` (when the file was last changed).
    Empty lines are rows; an empty file, or one with nothing but a mark, has none.
    """
    lines = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(folder)
        .select(
            F.col("_metadata.file_path").alias("file_uri"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.col("_metadata.file_size").alias("file_size"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            # Bytes the line occupies in its file, its LF included.
            (F.octet_length("value").cast("long") + 1).alias("nbytes"),
            F.col("value").alias("line"),
        )
    )
    path = decode_uri_path(below_folder(F.col("file_uri"), fs.folder_path(spark, folder, encoded=True))).alias("path")
    splits = _splits(lines)
    if not with_offset and splits.filter("marked").isEmpty():
        return lines.select(path, "line")
    splits = checkpointed(splits)
    if splits.count() <= SPLITS_BROADCAST_LIMIT:
        splits = F.broadcast(splits)
    kinds = "file_uri string, block_start bigint, nbytes bigint, received_at timestamp, line string"
    placed = lines.select("file_uri", "block_start", "nbytes", "received_at", "line").mapInArrow(
        _add_position, f"{kinds}, position bigint"
    )
    offset = F.col("split_start") + F.col("position")
    restored = F.when(F.col("marked") & (offset == 0), F.concat(F.lit(BYTE_ORDER_MARK), "line")).otherwise(F.col("line"))
    after_mark = F.when(F.col("marked") & (offset > 0), offset + 3).otherwise(offset)
    found = placed.join(splits, ["file_uri", "block_start"]).select(
        path, after_mark.alias("offset"), restored.alias("line"), "received_at"
    )
    return found if with_offset else found.select("path", "line")


def read_lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Lines of landed files, at least ``path, offset, line``: a table of a tables folder, or a folder of text files.

    A folder that directly holds Parquet datasets (``*.parquet``) is a tables folder.
    """
    if any(name.endswith(".parquet") for name in fs.list_children(spark, folder)):
        return read_table(spark, folder, table)
    return scan_text_files(spark, folder)


def scan_key_value_text(spark: SparkSession, folder: str, sep: str = " ") -> DataFrame:
    """Lines of the files under ``folder`` cut at the first ``sep``: ``path, offset, key, value``.

    A line without the separator is all key with an empty value.
    """
    lines = scan_text_files(spark, folder)
    return lines.select("path", "offset", key_before("line", sep).alias("key"), value_after("line", sep).alias("value"))
