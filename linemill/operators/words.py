"""Word and key counting over lines of text.

Tokens come from ``space_tokens``: split on the space character only, keeping
leading and inner empty tokens and dropping trailing ones.  Counting is a
``groupBy`` whose partial aggregation acts as the combiner: each task counts
its own words before anything is shuffled, so the most frequent words cost
one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions.text import key_before_space, space_tokens, value_after_space
from linemill.operators.ordering import top_k_per_group
from linemill.operators.skew import broadcast_if_few, join_totals
from linemill.session import checkpointed


def tokenize(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token: ``keep`` columns, ``token_no`` (0-based) and ``word``."""
    return lines.select(*keep, F.posexplode(space_tokens(line_col)).alias("token_no", "word")).withColumn(
        "token_no", F.col("token_no").cast("int")
    )


def words(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token occurrence, without its position: ``keep`` and ``word``."""
    return lines.select(*keep, F.explode(space_tokens(line_col)).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, count`` over all lines, the empty token included."""
    return words(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_by_shard(lines: DataFrame, shard_cols: Sequence[str], line_col: str = "line") -> DataFrame:
    """Partial counts: ``shard columns, word, count`` within each shard."""
    return words(lines, line_col, keep=shard_cols).groupBy(*shard_cols, "word").agg(F.count(F.lit(1)).alias("count"))


def merge_word_counts(partials: DataFrame) -> DataFrame:
    """Corpus totals from stored partial counts (``word, count`` per shard)."""
    return partials.groupBy("word").agg(F.sum("count").cast("long").alias("count"))


def word_count_combined(lines: DataFrame, shard_cols: Sequence[str], line_col: str = "line") -> DataFrame:
    """Count within each shard first, then add the partial counts; equals ``word_count``."""
    return merge_word_counts(word_count_by_shard(lines, shard_cols, line_col))


def word_count_in_batches(batched: DataFrame, batch_cols: Sequence[str], line_col: str = "line") -> DataFrame:
    """Word counts with the lines of each batch brought together first; equals ``word_count``.

    A batch is one row while its words are taken, so a shuffle moves lines, not single words.
    """
    together = batched.groupBy(*batch_cols).agg(F.collect_list(line_col).alias("lines"))
    tokens = together.select(F.explode(F.flatten(F.transform("lines", space_tokens))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def split_key_value(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, ``key`` (before the first space) and ``value`` (after it)."""
    return lines.select(*keep, key_before_space(line_col).alias("key"), value_after_space(line_col).alias("value"))


def key_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines per leading key: ``key, count``."""
    return lines.select(key_before_space(line_col).alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("count"))


def inverted_index(lines: DataFrame, line_col: str = "line", doc_col: str = "path") -> DataFrame:
    """``word, path, count``: occurrences of each word in each file."""
    return (
        words(lines, line_col, keep=[doc_col])
        .groupBy("word", doc_col)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def document_frequency(index: DataFrame, doc_col: str = "path") -> DataFrame:
    """``word, files, count`` from an inverted index."""
    return index.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("count").cast("long").alias("count"))


def keywords(lines: DataFrame, k: int = 10, line_col: str = "line", doc_col: str = "path") -> DataFrame:
    """``path, rank, word, score``: the k words most characteristic of each file.

    A word's score is its count in the file times the logarithm of how many times
    more files there are than files with the word, to 6 decimals; ties go to the
    smaller word.  Words are the non-empty pieces between spaces.  Those found in
    every file score nothing and are dropped before anything is joined.
    """
    each = words(lines, line_col, keep=[doc_col]).filter("word != ''")
    index = checkpointed(each.groupBy("word", doc_col).agg(F.count(F.lit(1)).alias("count")))
    files = lines.agg(F.count_distinct(doc_col)).first()[0]
    held = checkpointed(index.groupBy("word").agg(F.count(F.lit(1)).alias("files")).filter(F.col("files") < files))
    score = F.round(F.col("count") * F.log(F.lit(float(files)) / F.col("files")), 6)
    scored = join_totals(index, held, "word", "files").select(doc_col, "word", score.alias("score"))
    ranked = top_k_per_group(scored, [doc_col], [F.col("score").desc(), F.col("word").asc()], k)
    return ranked.select(doc_col, "rank", "word", "score")


def collocations(lines: DataFrame, min_count: int = 5, min_ratio: float = 10.0, line_col: str = "line") -> DataFrame:
    """``first_word, second_word, count, ratio``: words that follow one another far more often than by chance.

    Words are the non-empty pieces between spaces; each forms a pair with the next one of its line.
    ``ratio`` compares a pair's count with the one expected if the words that begin pairs and those
    that end them met at random.  Pairs found fewer than ``min_count`` times, or with a ratio below
    ``min_ratio``, are left out.
    """
    pieces = lines.select(F.filter(F.split(line_col, " "), lambda word: word != "").alias("words"))
    next_words = F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0)))
    pairs = pieces.select(F.inline(F.arrays_zip("words", next_words)).alias("first_word", "second_word"))
    found = pairs.filter("second_word is not null").groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("count"))
    counts = checkpointed(found)
    total = counts.agg(F.sum("count")).first()[0] or 0
    beginning = counts.groupBy("first_word").agg(F.sum("count").cast("double").alias("beginning"))
    ending = counts.groupBy("second_word").agg(F.sum("count").cast("double").alias("ending"))
    # Most pairs are rare, so they go before the joins.
    frequent = counts.filter(F.col("count") >= min_count).join(beginning, "first_word").join(ending, "second_word")
    ratio = F.col("count") * F.lit(float(total)) / (F.col("beginning") * F.col("ending"))
    return frequent.select("first_word", "second_word", "count", ratio.alias("ratio")).filter(F.col("ratio") >= min_ratio)


def line_stats(lines: DataFrame, line_col: str = "line", doc_col: str = "path") -> DataFrame:
    """Lines and bytes (UTF-8 length plus one line end per line) of each file."""
    return lines.groupBy(doc_col).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length(line_col) + 1).cast("long").alias("bytes"),
    )


def line_numbers(
    lines: DataFrame,
    doc_col: str = "path",
    order_col: str = "offset",
    bucket_bytes: int = 1 << 24,
) -> DataFrame:
    """Add ``line_no``: 0-based index of each line within its file by ``order_col``.

    Lines are first numbered within buckets of ``bucket_bytes`` of offset, then
    each bucket is shifted by the line count of the file's earlier buckets (a
    table with one row per bucket).  No window ever spans more than one bucket,
    so a huge file is numbered by many tasks.
    """
    bucketed = lines.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_bytes)).cast("long"))
    within = Window.partitionBy(doc_col, "_bucket").orderBy(order_col)
    numbered = bucketed.withColumn("_in_bucket", F.row_number().over(within) - 1)
    counts = bucketed.groupBy(doc_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(doc_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(doc_col, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    return (
        numbered.join(bases, [doc_col, "_bucket"])
        .withColumn("line_no", (F.col("_base") + F.col("_in_bucket")).cast("long"))
        .drop("_bucket", "_in_bucket", "_base")
    )


def line_batches(lines: DataFrame, n: int = 3, doc_col: str = "path", order_col: str = "offset") -> DataFrame:
    """Add ``line_no`` and ``batch_id = line_no div n``: batches of n consecutive lines per file."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return line_numbers(lines, doc_col, order_col).withColumn("batch_id", F.floor(F.col("line_no") / n).cast("long"))


def concat_per_key(df: DataFrame, key: Sequence[str] | str, value: str, sep: str = " ", trailing: bool = False) -> DataFrame:
    """``key columns, values``: a group's values sorted and joined by ``sep``.

    Duplicates are kept; nulls are skipped.  With ``trailing`` every value is
    followed by the separator, the last one included.
    """
    keys = [key] if isinstance(key, str) else list(key)
    joined = F.array_join(F.sort_array(F.collect_list(value)), sep)
    if trailing:
        joined = F.when(F.size(F.collect_list(value)) > 0, F.concat(joined, F.lit(sep))).otherwise(F.lit(""))
    return df.groupBy(*keys).agg(joined.alias("values"))


def duplicate_files(lines: DataFrame, doc_col: str = "path", within: Column | None = None) -> DataFrame:
    """Files whose lines exactly equal those of a file with a smaller path.

    ``within``, a function of the path, restricts this to files that agree in it.

    ``path, original, lines, bytes``: one row per copy, ``original`` being the
    smallest path with the same content.  A fingerprint (line count, bytes and
    the XOR of hashes of each ``(offset, line)``) proposes candidates without
    gathering any file's lines; every candidate is then checked line by line
    against its original with a join over the lines of those files only, so
    the answer is exact and the check costs as much as the candidates' lines.
    """
    keyed = lines.select(doc_col, "offset", "line")
    prints = keyed.groupBy(doc_col).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + 1).cast("long").alias("bytes"),
        F.bit_xor(F.xxhash64("offset", "line")).alias("digest"),
    ).withColumn("scope", F.xxhash64(F.lit(0) if within is None else within))
    # One small row per file, joined to itself below: without this, both sides would read all lines.
    prints = checkpointed(prints)
    fingerprint = ["lines", "bytes", "digest", "scope"]
    originals = prints.groupBy(*fingerprint).agg(
        F.min(doc_col).alias("original"), F.count(F.lit(1)).alias("_n")
    ).filter(F.col("_n") > 1)
    # Candidate copies: one small row per file that may be a copy.
    candidates = checkpointed(
        prints.join(originals, fingerprint)
        .filter(F.col(doc_col) != F.col("original"))
        .select(doc_col, "original", "lines", "bytes")
    )
    if candidates.isEmpty():
        return candidates
    involved = (
        candidates.select(doc_col)
        .unionByName(candidates.select(F.col("original").alias(doc_col)))
        .distinct()
    )
    # Lines of the candidates and their originals only, read once.
    relevant = checkpointed(keyed.join(broadcast_if_few(involved), doc_col))
    member_lines = relevant.join(candidates.select(doc_col, "original"), doc_col)
    original_lines = relevant.withColumnRenamed(doc_col, "original")
    matched = member_lines.join(original_lines, ["original", "offset", "line"]).groupBy(doc_col).agg(
        F.count(F.lit(1)).alias("_matched")
    )
    return (
        candidates.join(matched, doc_col)
        .filter(F.col("_matched") == F.col("lines"))
        .select(doc_col, "original", "lines", "bytes")
    )
