"""Text jobs over lines of text files (``corpus_lines``): word and key counts,
line batches, indexes and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators import sketches, words
from linemill.operators.ordering import first_per_group, top_n
from linemill.plans.common import new_output_folder, output_location
from linemill.sources.delimited import write_delimited_text
from linemill.sources.text import read_lines, scan_text_files

# A written "<text><TAB><count>" line; the text itself may contain tabs.
_TEXT_AND_COUNT = r"(?s)\A(.*)\t([0-9]+)\z"
_WORD_PAIR = r"(?s)\A([^ ]*) ([^ ]*)\t([0-9]+)\t([^\t]+)\z"
_KEYWORD = r"(?s)\A([^\t]*)\t([0-9]+)\t(.*)\t([^\t]+)\z"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, tables_dir, "corpus_lines")


def read_counts_text(spark: SparkSession, folder: str, key: str = "word") -> DataFrame:
    """Read ``<key><TAB><count>`` lines back as ``key, count`` (split at the last tab)."""
    written = scan_text_files(spark, folder, with_offset=False)
    return written.select(
        F.regexp_extract("line", _TEXT_AND_COUNT, 1).alias(key),
        F.regexp_extract("line", _TEXT_AND_COUNT, 2).cast("long").alias("count"),
    )


def _write_counts(spark: SparkSession, counts: DataFrame, key: str, output: str) -> DataFrame:
    write_delimited_text(counts, output, [key, "count"], order_by=[F.col(key).asc()])
    return read_counts_text(spark, output, key)


def word_count_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Count every token of the corpus; writes ``word<TAB>count`` lines in byte
    order of word to ``output`` (refused if it exists) and returns them."""
    output = output_location(spark, output, "word-count")
    return _write_counts(spark, words.word_count(_lines(spark, tables_dir)), "word", output)


def word_count_combiner_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Word count that first counts within each input file, then adds the partial counts."""
    output = output_location(spark, output, "word-count-combined")
    counts = words.word_count_combined(_lines(spark, tables_dir), ["path"])
    return _write_counts(spark, counts, "word", output)


def key_count_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Lines per leading key (text before the first space), written as ``key<TAB>count``."""
    output = output_location(spark, output, "key-count")
    return _write_counts(spark, words.key_count(_lines(spark, tables_dir)), "key", output)


def line_batch_word_count_job(spark: SparkSession, tables_dir: str, n: int = 3, output: str | None = None) -> DataFrame:
    """Word count where each batch of n consecutive lines of a file is one unit of
    work: its lines are brought together, then its words are counted."""
    output = output_location(spark, output, "batch-word-count")
    batched = words.line_batches(_lines(spark, tables_dir), n)
    counts = words.word_count_in_batches(batched, ["path", "batch_id"])
    return _write_counts(spark, counts, "word", output)


def key_value_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line cut at its first space into ``key`` and ``value``."""
    return words.split_key_value(_lines(spark, tables_dir), keep=["path", "offset"])


def line_batch_scan(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Lines numbered within each file by offset and grouped into batches of n."""
    batched = words.line_batches(_lines(spark, tables_dir).select("path", "offset"), n)
    return batched.select("path", "offset", "line_no", "batch_id")


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token with its line's path and offset and its place in the line."""
    return words.tokenize(_lines(spark, tables_dir), keep=["path", "offset"])


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent words (ties broken by word)."""
    counts = words.word_count(_lines(spark, tables_dir))
    return top_n(counts, [F.col("count").desc(), F.col("word").asc()], k).select("position", "word", "count")


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every word, each file it occurs in and how often."""
    return words.inverted_index(_lines(spark, tables_dir)).select("word", "path", "count")


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every word, the number of files containing it and its total count."""
    return words.document_frequency(words.inverted_index(_lines(spark, tables_dir)))


def key_first_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each leading key, the first line (by path, then offset) with its value."""
    kv = words.split_key_value(_lines(spark, tables_dir), keep=["path", "offset"])
    return first_per_group(kv, ["key"], ["path", "offset"], ["path", "offset", "value"])


def file_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and bytes of every file, line ends included."""
    return words.line_stats(_lines(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct tokens (64 HyperLogLog++ sketches, about 0.25% standard error)."""
    toks = words.words(_lines(spark, tables_dir))
    return sketches.approx_distinct(toks, "word", name="distinct_words_estimate")


def approx_top_words(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with counts estimated in bounded memory."""
    toks = words.words(_lines(spark, tables_dir))
    return sketches.frequent_items(toks, "word", share, share / 10, name="count_estimate")


def corpus_duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text files that are exact copies of another file, each with the smallest path sharing its content."""
    return words.duplicate_files(_lines(spark, tables_dir))


def document_keywords_job(spark: SparkSession, tables_dir: str, output: str | None = None, k: int = 10) -> DataFrame:
    """The k words most characteristic of each text file, written as ``path, rank, word, score`` lines.

    ``output`` is refused if it exists.  Returns the written rows.
    """
    output = output_location(spark, output, "keywords")
    write_delimited_text(words.keywords(_lines(spark, tables_dir), k), output, ["path", "rank", "word", "score"])
    part = lambda group: F.regexp_extract("line", _KEYWORD, group)
    return scan_text_files(spark, output, with_offset=False).select(
        part(1).alias("path"), part(2).cast("int").alias("rank"), part(3).alias("word"), part(4).cast("double").alias("score")
    )


def word_collocations_job(
    spark: SparkSession, tables_dir: str, output: str | None = None, min_count: int = 5, min_ratio: float = 10.0
) -> DataFrame:
    """Words that follow one another far more often than by chance, such as names and set phrases.

    Writes ``first second<TAB>count<TAB>ratio`` lines, highest ratio first, to ``output``
    (refused if it exists); the space between the words tells them apart, as words can
    hold tabs.  Returns the written rows.
    """
    output = new_output_folder(spark, output, "collocations")
    pairs = words.collocations(_lines(spark, tables_dir), min_count, min_ratio)
    order = [F.col("ratio").desc(), "first_word", "second_word"]
    ranked = pairs.orderBy(*order).select(F.concat_ws(" ", "first_word", "second_word").alias("pair"), "count", "ratio")
    write_delimited_text(ranked, output)
    part = lambda group: F.regexp_extract("line", _WORD_PAIR, group)
    return scan_text_files(spark, output, with_offset=False).select(
        part(1).alias("first_word"), part(2).alias("second_word"), part(3).cast("long").alias("count"), part(4).cast("double").alias("ratio")
    )
