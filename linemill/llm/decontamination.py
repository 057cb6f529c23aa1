"""Find and remove documents that repeat passages of a benchmark.

Each task sorts the suffixes of its own documents (a suffix array over words)
and looks every benchmark suffix up in it by binary search, so the cost is one
pass over the text, whatever the benchmark holds.  Suffixes that start with
words no benchmark item uses can't match and are left out of the arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.wordhash import LETTERS, Words, find_words, slices

#: Benchmark text searched for in one pass over the documents; more text takes more passes.
BLOCK_BYTES = 8 << 20
WINDOW = 10

_MATCHES = "array<struct<start: bigint, stop: bigint, item_id: string>>"
_TABLE_BITS = 20


class BenchmarkWindows:
    """Every run of ``window`` words of some benchmark items, ready to be searched for.

    An item with fewer words, but not none, is one run of its own length.
    """

    def __init__(self, ids: list[str], texts: pa.Array, window: int):
        words = find_words(texts, LETTERS)
        self.ids = np.array(ids, dtype=object)
        self.window = window
        self.vocabulary = np.unique(words.hash)
        self.known = np.zeros(1 << _TABLE_BITS, dtype=bool)
        self.known[(self.vocabulary >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)] = True
        length = np.minimum(words.counts, window)[words.text]
        starts = np.flatnonzero(np.arange(len(words.hash)) + length <= words.first[1:][words.text])
        self.shortest = int(length.min()) if len(length) else window
        keys = suffix_keys(self.word_numbers(words.hash), words, starts, window)
        keys[np.arange(window) >= length[starts][:, None]] = 0
        # One row for each distinct run of an item: its first place there.
        rows = np.column_stack([keys.astype(np.int64), length[starts], words.text[starts]])
        _, first = np.unique(rows, axis=0, return_index=True) if len(rows) else (None, np.zeros(0, np.int64))
        self.item = words.text[starts][first]
        self.place = starts[first]
        self.length = length[starts][first]
        self.low = as_sortable(keys[first])
        high = keys[first]
        high[np.arange(window) >= self.length[:, None]] = 0xFFFFFFFF
        self.high = as_sortable(high)

    def word_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each word in the benchmark's vocabulary, from 1; 0 if it isn't there."""
        out = np.zeros(len(hashes), dtype=np.uint32)
        maybe = np.flatnonzero(self.known[(hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)])
        at = np.searchsorted(self.vocabulary, hashes[maybe])
        at[at == len(self.vocabulary)] = 0
        found = self.vocabulary[at] == hashes[maybe]
        out[maybe[found]] = at[found] + 1
        return out

    def search(self, words: Words) -> tuple[np.ndarray, ...]:
        """Longest verbatim matches: first word, word after the last, and item of each."""
        number = self.word_numbers(words.hash)
        left = words.first[1:][words.text] - np.arange(len(number))
        usable = left >= self.shortest
        for k in range(self.shortest):
            usable[: len(number) - k] &= number[k:] > 0
        starts = np.flatnonzero(usable)
        suffixes = as_sortable(suffix_keys(number, words, starts, self.window))
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        low = np.searchsorted(suffixes, self.low, side="left")
        count = np.searchsorted(suffixes, self.high, side="right") - low
        run = np.repeat(np.arange(len(count)), count)
        nth = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
        start = starts[order[low[run] + nth]]
        return self._joined(start, run, words)

    def _joined(self, start: np.ndarray, run: np.ndarray, words: Words) -> tuple[np.ndarray, ...]:
        """Join matches that continue one another in both the document and the item."""
        shift = start - self.place[run]
        order = np.lexsort((start, shift, self.item[run], words.text[start]))
        start, run, shift = start[order], run[order], shift[order]
        fresh = np.ones(len(start), dtype=bool)
        fresh[1:] = (
            (start[1:] != start[:-1] + 1)
            | (shift[1:] != shift[:-1])
            | (self.item[run[1:]] != self.item[run[:-1]])
            | (words.text[start[1:]] != words.text[start[:-1]])
        )
        first = np.flatnonzero(fresh)
        last = np.append(first[1:], len(start))[: len(first)] - 1
        return start[first], start[last] + self.length[run[last]], self.item[run[first]]


def suffix_keys(number: np.ndarray, words: Words, starts: np.ndarray, window: int) -> np.ndarray:
    """The next ``window`` word numbers from each start; 0 beyond the end of the text."""
    keys = np.zeros((len(starts), window), dtype=np.uint32)
    end = words.first[1:][words.text[starts]]
    for k in range(window):
        inside = starts + k < end
        keys[inside, k] = number[starts[inside] + k]
    return keys


def as_sortable(keys: np.ndarray) -> np.ndarray:
    """Rows of numbers as byte strings that sort in the same order."""
    width = keys.shape[1] * 4
    return np.ascontiguousarray(keys.astype(">u4")).view(f"S{width}").reshape(-1)


def benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[tuple[list[str], list[str]]]:
    """Item ids and texts of the benchmark, at most about ``block_bytes`` at a time."""
    ids: list[str] = []
    texts: list[str] = []
    size = 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        if row[1] is None:
            continue
        if texts and size + len(row[1]) > block_bytes:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
    yield ids, texts


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``doc_id, n_words, matches``: where each document repeats the benchmark.

    A match is a longest run of at least ``window`` words (or a whole shorter
    item) found verbatim in an item, case aside; ``start`` and ``stop`` count
    words over all rows of the document.  Null and empty texts have no words and
    no matches; items without words are ignored.  One row is returned for each
    doc_id: rows that share one, null included, are counted together.  Other
    columns of either table are ignored.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    doc_type = dict(texts.dtypes)["doc_id"]
    passes = None
    for number, (ids, items) in enumerate(benchmark_blocks(benchmark, block_bytes)):
        found = texts.mapInArrow(
            _searcher(BenchmarkWindows(ids, pa.array(items, pa.string()), window)),
            f"doc_id {doc_type}, n_words bigint, matches {_MATCHES}",
        ).withColumn("pass", F.lit(number))
        passes = found if passes is None else passes.unionByName(found)
    return passes.groupBy("doc_id").agg(
        F.sum(F.when(F.col("pass") == 0, F.col("n_words")).otherwise(0)).alias("n_words"),
        F.flatten(F.collect_list("matches")).alias("matches"),
    )


def _searcher(index: BenchmarkWindows):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"), LETTERS)
            start, stop, item = index.search(words)
            text = words.text[start]
            offsets = np.searchsorted(text, np.arange(batch.num_rows + 1))
            base = words.first[text]
            match = pa.StructArray.from_arrays(
                [pa.array(start - base), pa.array(stop - base), pa.array(index.ids[item], pa.string())],
                ["start", "stop", "item_id"],
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts), pa.ListArray.from_arrays(offsets.astype(np.int32), match)],
                ["doc_id", "n_words", "matches"],
            )

    return search


def matched_words(matches: str = "matches"):
    """Number of words inside at least one match, counting overlaps once."""
    folded = F.aggregate(
        F.sort_array(matches),
        F.struct(F.lit(0).cast("bigint").alias("upto"), F.lit(0).cast("bigint").alias("n")),
        lambda seen, m: F.struct(
            F.greatest(seen["upto"], m["stop"]).alias("upto"),
            (seen["n"] + F.greatest(m["stop"] - F.greatest(seen["upto"], m["start"]), F.lit(0))).alias("n"),
        ),
    )
    return folded["n"]


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents, all columns kept, that repeat no passage of the benchmark."""
    found = benchmark_matches(documents, benchmark, window).filter(F.size("matches") > 0)
    return documents.join(found.select("doc_id"), documents["doc_id"].eqNullSafe(found["doc_id"]), "left_anti")
