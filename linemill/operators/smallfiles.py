"""Collections of small files: packing into SequenceFiles, incremental packs and
reading files as text lines.

A pack folder holds one sub-folder per packing run, ``<pack>/part-<n>/``, each a
SequenceFile output of (path, bytes) records in path order, plus
``<pack>/_index/part-<n>/``, a Parquet index of the paths, sizes and digests
that run packed.  Adding files reads only the index to skip paths already
packed, and never rewrites an earlier run.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.columns import byte_length, sha256_hex
from linemill.functions.text import text_lines, utf8_text
from linemill.operators.ordering import first_per_group
from linemill.session import checkpointed
from linemill.sources import fs
from linemill.sources.files import read_sequence_file, read_sequence_files, sequence_file_parts, write_sequence_file

# Content that one part file of a pack holds, about: parts are cut by path order.
# One task reads, sorts and writes all of a part.
PART_BYTES = 128 << 20


def part_count(content_bytes: int, part_bytes: int = PART_BYTES) -> int:
    """Number of part files for that much content, at least one."""
    return max(1, math.ceil(content_bytes / part_bytes))


def pack_files(files: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write ``path, content`` rows as SequenceFile records in path order, one for each path (fails if ``path`` exists)."""
    if num_files is None:
        num_files = part_count(files.agg(F.sum(byte_length("content"))).first()[0] or 0)
    write_sequence_file(files, path, "path", "content", num_files)


def merge_packs(spark: SparkSession, packs: Sequence[str], path: str) -> None:
    """Merge packs into a new one at ``path`` (fails if it exists), in path order.

    ``packs`` are folders that ``pack_files`` wrote.  A path found more than once keeps
    its first record: that of the earliest pack given, and within a pack the one
    that stands first.  The given packs are only read.  Contents are moved once,
    by the sort that writes them.
    """
    records = [read_sequence_file(spark, pack).withColumn("pack", F.lit(n)) for n, pack in enumerate(packs)]
    merged = reduce(DataFrame.unionByName, records)
    content_bytes = merged.agg(F.sum(byte_length("content"))).first()[0] or 0
    write_sequence_file(merged, path, "path", "content", part_count(content_bytes), prefer=["pack", "position"])


def file_lines(files: DataFrame) -> DataFrame:
    """``path, line_no, line`` for every line of every file.

    Content is decoded as UTF-8 (ill-formed bytes become U+FFFD, a byte-order
    mark stays as U+FEFF) and cut at LF, CRLF or a lone CR.
    """
    return files.select("path", F.posexplode(text_lines(utf8_text("content"))).alias("line_no", "line")).withColumn(
        "line_no", F.col("line_no").cast("long")
    )


def clean_text(files: DataFrame) -> DataFrame:
    """``path, encoding, changed, content``: every file as UTF-8 text whose lines all end in LF.

    Byte-order marks at the start go.  A file that isn't well-formed UTF-8 then is read as
    ``iso-8859-1``, which gives every byte a character.  CRLF and a lone CR become LF, and a
    last line without an end gets one.  ``changed`` tells files whose bytes differ from before;
    cleaning what is clean changes nothing.
    """
    # One character for each byte, so that marks are found whatever the other bytes are.
    as_bytes = F.decode("content", "ISO-8859-1")
    without_marks = F.encode(F.regexp_replace(as_bytes, r"\A(?:\xEF\xBB\xBF)+", ""), "ISO-8859-1")
    marked = F.startswith("content", F.lit(b"\xef\xbb\xbf"))
    body = files.select("path", "content", F.when(marked, without_marks).otherwise(F.col("content")).alias("body"))
    unicode = F.is_valid_utf8(F.col("body").cast("string"))
    text = F.when(unicode, F.col("body").cast("string")).otherwise(F.decode("body", "ISO-8859-1"))
    even = body.select("path", "content", unicode.alias("unicode"), F.regexp_replace(text, "\r\n?", "\n").alias("text"))
    ended = F.when((F.col("text") == "") | F.endswith("text", F.lit("\n")), F.col("text")).otherwise(F.concat("text", F.lit("\n")))
    clean = even.withColumn("clean", ended.cast("binary"))
    encoding = F.when(F.col("unicode"), "utf-8").otherwise("iso-8859-1")
    return clean.select(
        "path", encoding.alias("encoding"), (F.col("clean") != F.col("content")).alias("changed"), F.col("clean").alias("content")
    )


def _run_names(spark: SparkSession, pack: str) -> list[str]:
    """Every run folder, committed or not."""
    return [n for n in fs.list_children(spark, pack, directories=True) if n.startswith("part-")]


def _committed_runs(spark: SparkSession, pack: str) -> list[str]:
    """Runs whose index was written, i.e. that finished."""
    indexed = set(fs.list_children(spark, f"{pack.rstrip('/')}/_index", directories=True))
    return [r for r in _run_names(spark, pack) if r in indexed]


def read_pack(spark: SparkSession, pack: str) -> DataFrame:
    """All records of the finished runs of a pack folder: ``position, path, content``."""
    parts: list[str] = []
    for run in _committed_runs(spark, pack):
        parts.extend(sequence_file_parts(spark, f"{pack.rstrip('/')}/{run}"))
    return read_sequence_files(spark, parts)


def add_to_pack(spark: SparkSession, files: DataFrame, pack: str, num_files: int | None = None) -> int:
    """Pack the files of ``files`` whose path is not yet in ``pack``, each path once.

    Returns the number of files added.  Earlier runs are left as they are; a
    load whose paths are all packed adds nothing and writes nothing.
    """
    pack = pack.rstrip("/")
    committed = _committed_runs(spark, pack)
    index_root = f"{pack}/_index"
    fresh = files.select("path", "content")
    if committed:
        packed = spark.read.parquet(*[f"{index_root}/{r}" for r in committed]).select("path")
        fresh = fresh.join(packed, "path", "left_anti")
    run = f"part-{len(_run_names(spark, pack)):05d}"
    digests = fresh.select("path", byte_length("content").alias("length"), sha256_hex("content").alias("sha256"))
    # Of rows that share a path, the one that is written.
    index = checkpointed(first_per_group(digests, ["path"], ["sha256"], ["length", "sha256"]))
    added, content_bytes = index.agg(F.count(F.lit(1)), F.sum("length")).first()
    if added == 0:
        return 0
    pack_files(fresh, f"{pack}/{run}", num_files or part_count(content_bytes))
    # The index is written after the records: a run without an index is
    # incomplete and its paths are packed again by the next call.
    index.write.mode("errorifexists").parquet(f"{index_root}/{run}")
    return added


def duplicate_groups(files: DataFrame) -> DataFrame:
    """Groups of files with identical bytes: ``sha256, length, files, saved_bytes, first_path``.

    ``saved_bytes`` is what a pack storing each content once would save;
    ``first_path`` is the smallest path of the group.  Only aggregates are
    kept per group, so a content shared by millions of files is still one
    small row built by partial aggregation.
    """
    digests = files.select("path", byte_length("content").alias("length"), sha256_hex("content").alias("sha256"))
    groups = digests.groupBy("sha256", "length").agg(
        F.count(F.lit(1)).alias("files"), F.min("path").alias("first_path")
    )
    return groups.filter(F.col("files") > 1).select(
        "sha256", "length", "files", ((F.col("files") - 1) * F.col("length")).alias("saved_bytes"), "first_path"
    )
