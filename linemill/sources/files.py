"""Whole-file input and SequenceFile output for collections of small files.

``scan_whole_files`` reads every file as one row with its raw bytes.  Spark's
``binaryFile`` source keeps the names of all files on the driver and plans no
split for an empty one.  So tasks list the folders, level by level, and read the
files through Arrow's file systems; the driver only learns how many there are.
Storage and patterns that Arrow can't open are read by ``binaryFile``.

SequenceFiles have no DataFrame reader or writer; the records cross into
Python workers only at this edge, in path order and range partitioned so that
several output files together keep the order.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby

from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linemill.functions.columns import byte_length, sha256_hex
from linemill.session import checkpointed
from linemill.sources import fs
from linemill.sources.text import below_folder, decode_uri_path

TEXT_WRITABLE = "org.apache.hadoop.io.Text"
BYTES_WRITABLE = "org.apache.hadoop.io.BytesWritable"

# Content that one task reads, about, and what opening a file costs, in bytes read meanwhile.
_TASK_BYTES = 128 << 20
_OPEN_BYTES = 64 << 10

_ENTRIES = "path string, folder boolean, length long"


def _is_hidden(name: str) -> bool:
    """Whether Spark's readers skip files and folders of that name."""
    marked = name.startswith("_") and "=" not in name and not name.startswith(("_metadata", "_common_metadata"))
    return marked or name.startswith(".") or name.endswith("._COPYING_")


def _listed_files(spark: SparkSession, root: str) -> DataFrame:
    """``path, length`` of all files below the folder ``root`` (a URI), each folder listed by one task."""

    def entries(folders: Iterable[Row]) -> Iterator[tuple[str, bool, int | None]]:
        store, base = FileSystem.from_uri(root)
        for folder in folders:
            for entry in store.get_file_info(FileSelector(f"{base.rstrip('/')}/{folder.path}")):
                if entry.type in (FileType.File, FileType.Directory) and not _is_hidden(entry.base_name):
                    is_folder = entry.type == FileType.Directory
                    yield f"{folder.path}{entry.base_name}{'/' if is_folder else ''}", is_folder, entry.size

    tasks = spark.sparkContext.defaultParallelism
    folders, levels = spark.createDataFrame([("",)], "path string"), []
    while not levels or not folders.isEmpty():
        level = checkpointed(spark.createDataFrame(folders.repartition(tasks).rdd.mapPartitions(entries), _ENTRIES))
        levels.append(level.filter("not folder").select("path", "length"))
        folders = level.filter("folder").select("path")
    return reduce(DataFrame.unionByName, levels)


def _arrow_reads(root: str) -> bool:
    """Whether Arrow can open ``root`` and finds a folder there."""
    try:
        store, base = FileSystem.from_uri(root)
        return store.get_file_info(base).type == FileType.Directory
    except (OSError, ValueError, NotImplementedError):
        return False


def scan_whole_files(spark: SparkSession, folder: str, keep_empty: bool = True) -> DataFrame:
    """One row per file under ``folder``: ``path`` relative to it and raw ``content``.

    Files are never split.  Names keep spaces and non-ASCII letters as written.
    Names starting with ``_`` or ``.`` are skipped, as every Hadoop-style reader
    does.  Empty files are kept unless ``keep_empty`` is false.
    """
    root = fs.qualified(spark, folder)
    if not _arrow_reads(root):
        return _scan_by_spark(spark, folder, keep_empty)
    files = _listed_files(spark, root)
    if not keep_empty:
        files = files.filter("length > 0")
    cost = files.agg(F.sum(F.col("length") + _OPEN_BYTES)).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(cost / _TASK_BYTES))

    def contents(rows: Iterable[Row]) -> Iterator[tuple[str, bytes]]:
        store, base = FileSystem.from_uri(root)
        for row in rows:
            with store.open_input_stream(f"{base.rstrip('/')}/{row.path}", compression=None) as file:
                yield row.path, file.read()

    return spark.createDataFrame(files.repartition(tasks).rdd.mapPartitions(contents), "path string, content binary")


def _scan_by_spark(spark: SparkSession, folder: str, keep_empty: bool) -> DataFrame:
    """``scan_whole_files`` by Spark's own reader, which lists all files on the driver."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    data = files.select(below_folder(F.col("path"), fs.folder_path(spark, folder, encoded=False)).alias("path"), "content")
    if keep_empty:
        # Only the names travel: the anti-join leaves the files without content.
        listed = spark.createDataFrame([(p,) for p in files.inputFiles()], "uri string")
        names = listed.select(decode_uri_path(below_folder(F.col("uri"), fs.folder_path(spark, folder, encoded=True))).alias("path"))
        empty = names.join(data.select("path"), "path", "left_anti")
        data = data.unionByName(empty.select("path", F.lit(b"").cast("binary").alias("content")))
    return data


def write_whole_files(files: DataFrame, folder: str) -> None:
    """Write every ``path, content`` row as the file ``<folder>/<path>``, bytes unchanged.

    Each task writes its own files, those of a repeated task again, so a lost executor
    leaves no gap.  A ``_SUCCESS`` file tells that all are written.  Paths must be unique
    and stay below the folder.  Works on storage that both Hadoop and Arrow can reach.
    """
    spark = files.sparkSession
    root = fs.qualified(spark, folder)

    def write_rows(rows: Iterable[Row]) -> None:
        store, base = FileSystem.from_uri(root)
        for row in rows:
            if ".." in row.path.split("/"):
                raise ValueError(f"path leaves the output folder: {row.path}")
            target = f"{base.rstrip('/')}/{row.path}"
            store.create_dir(target.rpartition("/")[0])
            with store.open_output_stream(target, compression=None) as out:
                out.write(bytes(row.content))

    files.select("path", "content").foreachPartition(write_rows)
    fs.write_marker(spark, f"{folder.rstrip('/')}/_SUCCESS")


def file_digests(df: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """``path``, ``length`` and lower-case hex ``sha256`` of each file's content."""
    return df.select(
        F.col(path_col).alias("path"),
        byte_length(content_col).alias("length"),
        sha256_hex(content_col).alias("sha256"),
    )


def write_sequence_file(
    df: DataFrame,
    path: str,
    key_col: str = "path",
    value_col: str = "content",
    num_files: int = 1,
    prefer: Sequence[str] = (),
) -> None:
    """Write (Text key, BytesWritable value) records in ascending key order, one for each key.

    Rows are range partitioned on the key into ``num_files`` files, so reading
    the part files in name order gives the records in key order.  Of rows that
    share a key, the first one by the ``prefer`` columns is written, and among
    equals the one whose value has the smallest SHA-256.  Fails if ``path`` exists.
    """
    ordered = (
        df.select(F.col(key_col).alias("k"), F.col(value_col).alias("v"), *prefer)
        .repartitionByRange(num_files, "k")
        .sortWithinPartitions("k", *prefer, sha256_hex("v"))
    )
    ordered.rdd.mapPartitions(_first_of_each_key).saveAsSequenceFile(path)


def _first_of_each_key(rows: Iterable[Row]) -> Iterator[tuple[str, bytearray]]:
    for key, same in groupby(rows, key=lambda row: row[0]):
        yield key, bytearray(next(same)[1])


def sequence_file_parts(spark: SparkSession, path: str) -> list[str]:
    """Part files of a SequenceFile output folder, in name (record) order."""
    base = path.rstrip("/")
    return [f"{base}/{name}" for name in fs.list_children(spark, base, directories=False)]


def read_sequence_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Records of SequenceFiles of (Text, BytesWritable) as ``position, path, content``.

    ``position`` is the 1-based place of a record in the concatenation of the
    given files, in the order given.
    """
    schema = T.StructType(
        [
            T.StructField("path", T.StringType(), False),
            T.StructField("content", T.BinaryType(), False),
            T.StructField("position", T.LongType(), False),
        ]
    )
    if not paths:
        return spark.createDataFrame([], schema)
    sc = spark.sparkContext
    records = sc.sequenceFile(",".join(paths), TEXT_WRITABLE, BYTES_WRITABLE)
    numbered = records.zipWithIndex().map(lambda kv: (kv[0][0], bytes(kv[0][1]), kv[1] + 1))
    return spark.createDataFrame(numbered, schema)


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Records of one SequenceFile output folder, see ``read_sequence_files``."""
    return read_sequence_files(spark, sequence_file_parts(spark, path))
