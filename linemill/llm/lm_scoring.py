"""Score documents with a Stupid Backoff language model of the corpus itself.

The score of a word after another is how often the pair occurs in other
documents, relative to the first word; for a pair that no other document has,
it is 0.4 times the word's own frequency.  Either is scaled by the share of the
word's occurrences that lie in other documents, so that a text can't make its own
words usual by repeating them.  Every word and every pair has its own
count, in tables partitioned by word and by pair that are joined to those of the
documents.  Common words make up most of any text, so their counts also go to
every task, and only the other words need the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.wordhash import FOLDED, find_words, mix, pair_hash, slices
from linemill.session import checkpointed

BACKOFF = 0.4
#: Occurrences that a word counts for if no other document has it.
UNSEEN = 0.5
#: A word is common if it makes up at least 1 / 2^20 of all words, so at most 2^20 words are.
COMMON_BITS = 20
#: Pairs are counted and joined in so many parts, one after the other, to need less disk at a time.
PARTS = 2


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n``: hash of every word of the corpus and how often it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=1 << 23):
            word, n = np.unique(find_words(batch.column("text"), FOLDED).hash, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class CommonWords:
    """Hashes of the common words and each one's count."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        order = np.argsort(words.view(np.uint64))
        self.words = words.view(np.uint64)[order]
        self.counts = counts[order].astype(np.float64)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's count, 1 if it isn't common, and whether it is."""
        if not len(self.words):
            return np.ones(len(hashes)), np.zeros(len(hashes), dtype=bool)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        common = self.words[at] == hashes
        return np.where(common, self.counts[at], 1.0), common


def vocabulary(texts: DataFrame, common_bits: int) -> tuple[CommonWords, DataFrame, int]:
    """The common words, ``word, n`` of the others that occur more than once, and the number of all words."""
    counts = word_counts(texts).persist()
    total = counts.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") * (1 << common_bits) >= total
    common = counts.filter(is_common).toArrow()
    others = checkpointed(counts.filter(~is_common & (F.col("n") > 1)))
    counts.unpersist()
    return CommonWords(*(common.column(c).to_numpy() for c in ("word", "n"))), others, total


def with_log_count(rows: DataFrame, word: str, counts: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``log_<word>``, the logarithm of that word's count, 0 where it is null.

    ``key`` is another hash in each row, which spreads those without a word over all tasks.
    """
    table = counts.select(F.col("word").alias("counted"), F.log("n").alias("log_n"))
    found = rows.join(table, F.coalesce(word, key) == F.col("counted"), "left")
    log_count = F.when(F.col(word).isNotNull(), F.col("log_n"))
    return found.withColumn(f"log_{word}", F.coalesce(log_count, F.lit(0.0))).drop("counted", "log_n")


def pair_counts(texts: DataFrame, common: CommonWords, part: int) -> DataFrame:
    """``pair, total, log_common, first, second``: how often each pair of one part occurs, if more than once.

    ``log_common`` sums the logarithms of its common words' counts; ``first`` and
    ``second`` are the hashes of its words that aren't common.  Most pairs occur
    once, so words are looked up after counting, and only their hashes are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=1 << 23):
            words = find_words(batch.column("text"), FOLDED)
            pair, inside = words.windows(2)
            at = np.flatnonzero(inside & (pair % np.uint64(PARTS) == part))
            _, one, n = np.unique(pair[at], return_index=True, return_counts=True)
            first, second = (pa.array(words.hash[at[one] + k].view(np.int64)) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([first, second, pa.array(n)], ["first", "second", "n"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [batch.column(word).to_numpy().view(np.uint64) for word in ("first", "second")]
            (n_first, first), (n_second, second) = map(common.look_up, hashes)
            others = [pa.array(h.view(np.int64), mask=known) for h, known in zip(hashes, (first, second))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(pair_hash(*hashes).view(np.int64)), batch.column("total"), pa.array(np.log(n_first) + np.log(n_second)), *others],
                ["pair", "total", "log_common", "first", "second"],
            )

    counted = texts.mapInArrow(count, "first bigint, second bigint, n bigint").groupBy("first", "second")
    repeated = counted.agg(F.sum("n").alias("total")).filter("total > 1")
    return repeated.mapInArrow(look_up, "pair bigint, total bigint, log_common double, first bigint, second bigint")


def document_pairs(texts: DataFrame, part: int) -> DataFrame:
    """``pair, doc_id, n``: how often each document has each pair of one part."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"), FOLDED)
            pair, inside = words.windows(2)
            at = np.flatnonzero(inside & (pair % np.uint64(PARTS) == part))
            pair, text = pair[at], words.text[at]
            _, one, n = np.unique(pair + mix(text.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
            one, n = one[order := np.argsort(one)], n[order]
            doc_id = batch.column("doc_id").take(pa.array(text[one]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(pair[one].view(np.int64)), doc_id, pa.array(n.astype(np.int32))], ["pair", "doc_id", "n"]
            )

    return texts.mapInArrow(pairs, f"pair bigint, doc_id {dict(texts.dtypes)['doc_id']}, n int")


def pair_gains(texts: DataFrame, common: CommonWords, counts: DataFrame, total: int, part: int) -> DataFrame:
    """``doc_id, gain``: what pairs of one part that other documents have add to a document's backed-off score."""
    table = pair_counts(texts, common, part)
    for word in ("first", "second"):
        table = with_log_count(table, word, counts, "pair")
    backed_off = F.col("log_common") + F.col("log_first") + F.col("log_second") + float(np.log(BACKOFF) - np.log(max(total, 1)))
    table = checkpointed(table.select("pair", "total", backed_off.alias("backed_off")))
    others = F.col("total") - F.col("n")
    found = document_pairs(texts, part).join(table, "pair").filter(others > 0)
    return found.groupBy("doc_id").agg(F.sum(F.col("n") * (F.log(others) - F.col("backed_off"))).alias("gain"))


def backed_off_scores(texts: DataFrame, common: CommonWords, counts: DataFrame, total: int) -> DataFrame:
    """``doc_id, n_words, backed_off``: the score of each document if no other had any of its pairs."""

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"), FOLDED)
            # Each word of a text once, in the order of the texts, with its occurrences there.
            own = words.hash + mix(words.text.astype(np.uint64) + np.uint64(1))
            _, one, n = np.unique(own, return_index=True, return_counts=True)
            one, n = one[order := np.argsort(one)], n[order]
            text, (held, known) = words.text[one], common.look_up(words.hash[one])
            logs = n * np.log(np.maximum(np.where(known, held - n, 0), UNSEEN))
            score = np.bincount(text, logs, minlength=batch.num_rows) - words.counts * np.log(max(total, 1))
            score = score + np.log(BACKOFF) * np.maximum(words.counts - 1, 0)
            offsets = np.append(0, np.cumsum(np.bincount(text[~known], minlength=batch.num_rows)))
            others = [
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[~known]))
                for values in (words.hash[one].view(np.int64), n.astype(np.int32))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts), pa.array(score), *others], ["doc_id", "n_words", "score", "others", "own"]
            )

    kinds = f"doc_id {dict(texts.dtypes)['doc_id']}, n_words bigint, score double, others array<bigint>, own array<int>"
    # Rows are numbered, as ids may be null or repeated; the checkpoint keeps the numbers the same in both uses.
    rows = checkpointed(texts.mapInArrow(scores, kinds)).withColumn("row", F.monotonically_increasing_id())
    # A word that isn't in the table occurs once, so no other document has it.
    found = rows.select("row", F.inline(F.arrays_zip(F.col("others").alias("word"), "own"))).join(counts, "word")
    elsewhere = F.greatest(F.col("n") - F.col("own"), F.lit(UNSEEN)) / UNSEEN
    logs = found.groupBy("row").agg(F.sum(F.col("own") * F.log(elsewhere)).alias("logs"))
    score = F.col("score") + F.coalesce("logs", F.lit(0.0))
    return rows.join(logs, "row", "left").select("doc_id", "n_words", score.alias("backed_off"))


def score_documents(documents: DataFrame, common_bits: int = COMMON_BITS) -> DataFrame:
    """``doc_id, n_words, log_score, score_per_word``: how usual each document's wording is in the corpus.

    ``log_score`` sums the natural logarithms of all words' scores; higher is
    more usual.  The first word of a text has its own frequency.  A null or empty
    text has no words, score 0 and a null ``score_per_word``.  One row is
    returned for each row of ``documents``; rows that share a doc_id count as one
    document, and those with a null doc_id are scored by single words.  Other
    columns are ignored.  ``common_bits`` sets which words' counts go to every
    task (see ``COMMON_BITS``) and doesn't change the scores.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    common, counts, total = vocabulary(texts, common_bits)
    named = texts.filter(F.col("doc_id").isNotNull())
    parts = [checkpointed(pair_gains(named, common, counts, total, part)) for part in range(PARTS)]
    gains = reduce(DataFrame.unionByName, parts).groupBy("doc_id").agg(F.sum("gain").alias("gains"))
    score = F.col("backed_off") + F.coalesce("gains", F.lit(0.0))
    return (
        backed_off_scores(texts, common, counts, total)
        .join(gains, "doc_id", "left")
        .select("doc_id", "n_words", score.alias("log_score"), F.try_divide(score, "n_words").alias("score_per_word"))
    )
