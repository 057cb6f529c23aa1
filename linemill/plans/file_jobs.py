"""Small-file jobs over the collection of whole small files (``small_files``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.columns import byte_length, sha256_hex
from linemill.operators import smallfiles, words
from linemill.plans.common import new_output_folder, output_location
from linemill.sources.files import read_sequence_file, write_whole_files
from linemill.sources.tables import read_table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, "small_files")
    # A file whose bytes could not be read must fail the job, never become an
    # empty record.
    return files.select(
        "path",
        F.when(F.col("content").isNull(), F.raise_error(F.concat(F.lit("unreadable file: "), F.col("path"))))
        .otherwise(F.col("content"))
        .alias("content"),
    )


def small_file_pack_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Pack all small files into a SequenceFile of (path, bytes) records in path order.

    ``output`` must not exist.  Returns the records read back from the written
    file: ``position`` (1-based place in the file), ``path``, ``length`` and the
    ``sha256`` of the content.
    """
    output = output_location(spark, output, "small-file-pack")
    smallfiles.pack_files(_files(spark, tables_dir), output)
    return _packed_records(spark, output)


def _packed_records(spark: SparkSession, pack: str) -> DataFrame:
    records = read_sequence_file(spark, pack)
    return records.select("position", "path", byte_length("content").alias("length"), sha256_hex("content").alias("sha256"))


def small_file_pack_merge_job(spark: SparkSession, packs: Sequence[str], output: str | None = None) -> DataFrame:
    """Merge packs of small files into one in path order, the first record of every path winning.

    ``packs`` are read in the order given and left as they are; ``output`` must not
    exist.  Returns the records read back from the merged pack.
    """
    output = output_location(spark, output, "small-file-merge")
    smallfiles.merge_packs(spark, packs, output)
    return _packed_records(spark, output)


def small_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text line of every small file, numbered from 0 within its file."""
    return smallfiles.file_lines(_files(spark, tables_dir))


def small_file_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count over the text lines of all small files."""
    return words.word_count(smallfiles.file_lines(_files(spark, tables_dir)))


def small_file_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Small files sharing exact bytes, grouped by SHA-256, with the bytes a pack could save."""
    return smallfiles.duplicate_groups(_files(spark, tables_dir))


def small_file_clean_text_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Small text files of mixed encodings and line ends as clean UTF-8 text that later jobs read alike.

    Writes each file as ``<output>/<path>``; ``output`` is refused if it exists, and the
    given files stay as they are.  Returns ``path, encoding, changed, length, sha256`` of
    every file, empty ones included: the encoding found, whether cleaning changed it, and
    its clean content's size and digest.
    """
    output = new_output_folder(spark, output, "clean-text")
    clean = smallfiles.clean_text(_files(spark, tables_dir))
    write_whole_files(clean, output)
    return clean.select("path", "encoding", "changed", byte_length("content").alias("length"), sha256_hex("content").alias("sha256"))
