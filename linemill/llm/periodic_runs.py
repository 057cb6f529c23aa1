"""Find stretches of text that repeat themselves with a period, such as loops of a broken scraper or model.

A run is a stretch of words that equals itself when moved by its period.  Blocks
of dyadic length, cut at regular distances, are small enough that every run holds
one together with its copy a period later.  So each block asks where it occurs in
the window next to it: a range successor query, answered by a wavelet tree over
the suffix array.  Occurrences that overlap form an arithmetic progression, and
these give the candidate periods, which are then extended as far as they hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.wordhash import PLAIN, find_words, mix, slices

#: Words of the shortest run that counts; every run also holds its period twice.
SHORTEST = 12
#: Distance and length of the shortest blocks; SHORTEST leaves room for one and its copy.
_STEP = 2
_BLOCK = 2 * _STEP


@dataclass(frozen=True)
class Factors:
    """Order of all pieces of a sequence whose lengths are powers of two.

    ``ranks[k][i]`` is the number of suffixes whose first 2^k symbols come before
    those at ``i``, so equal pieces have equal ranks.  Each has one entry more,
    which equals none.
    """

    ranks: list[np.ndarray]

    @classmethod
    def of(cls, symbols: np.ndarray) -> Factors:
        n = len(symbols)
        rank = _group_starts(np.argsort(symbols, kind="stable"), symbols, np.zeros(n, dtype=np.int64))
        ranks, length = [rank], 1
        while length < n:
            size = np.bincount(rank, minlength=n)
            tied = np.flatnonzero(size[rank] > 1)
            if not len(tied):
                break
            after = np.where(tied + length < n, rank[np.minimum(tied + length, n - 1)] + 1, 0)
            keys = rank[tied] * (n + 1) + after
            finer = rank.copy()
            finer[tied] = _group_starts(np.argsort(keys, kind="stable"), keys, rank[tied])
            rank, length = finer, 2 * length
            ranks.append(rank)
        return cls([np.append(r, -1) for r in ranks])

    def common_after(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols from ``i`` on equal those from ``j`` on, for ``i < j``."""
        at, other = i.copy(), j.copy()
        for k in reversed(range(len(self.ranks))):
            step = (self.ranks[k][at] == self.ranks[k][other]).astype(np.int64) << k
            at, other = at + step, other + step
        return at - i

    def common_before(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols before ``i`` equal those before ``j``, for ``i < j``."""
        at = i.copy()
        for k in reversed(range(len(self.ranks))):
            there = at - (1 << k)
            same = self.ranks[k][np.maximum(there, 0)] == self.ranks[k][np.maximum(there, 0) + (j - i)]
            at = np.where((there >= 0) & same, there, at)
        return i - at


def _group_starts(order: np.ndarray, keys: np.ndarray, base: np.ndarray) -> np.ndarray:
    """For each element its ``base`` plus the number of smaller keys with the same base."""
    place, out = np.arange(len(order)), np.empty(len(order), dtype=np.int64)
    first = lambda values: np.maximum.accumulate(np.where(np.append(True, values[1:] != values[:-1]), place, 0))
    out[order] = base[order] + first(keys[order]) - first(base[order])
    return out


class WaveletTree:
    """Counts and selects, by value, within any range of an array of numbers below its length."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(len(values) - 1).bit_length()))):
            zero = (values >> bit) & 1 == 0
            self.levels.append((bit, np.append(0, np.cumsum(zero))))
            values = np.concatenate([values[zero], values[~zero]])

    def below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many numbers at ``low`` to ``high`` are smaller than ``value``."""
        count = np.zeros(len(low), dtype=np.int64)
        for bit, zeros in self.levels:
            one = (value >> bit) & 1 == 1
            a, b = zeros[low], zeros[high]
            count += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return count

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The number with ``n`` smaller ones among those at ``low`` to ``high``."""
        value = np.zeros(len(low), dtype=np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = n >= b - a
            value |= one.astype(np.int64) << bit
            n = np.where(one, n - (b - a), n)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return value


def _candidates(factors: Factors) -> np.ndarray:
    """Rows of a place and a period: the symbols there may begin to repeat after it."""
    n = len(factors.ranks[0]) - 1
    order = np.empty(n, dtype=np.int64)
    order[factors.ranks[-1][:-1]] = np.arange(n)
    tree, found = WaveletTree(order), []
    for level in range(_BLOCK.bit_length() - 1, len(factors.ranks)):
        length = 1 << level
        step = length // 2
        # Runs with these periods hold a block of this length and its copy; the first level takes all shorter ones.
        shortest, longest = (1 if step == _STEP else 3 * step - 1), 6 * step - 2
        rank = factors.ranks[level][:-1]
        size = np.bincount(rank, minlength=n)
        block = np.arange(0, n, step)
        block = block[size[rank[block]] > 1]
        low, high = rank[block], rank[block] + size[rank[block]]
        for start in range(shortest, longest + 1, length):  # parts so short that all occurrences overlap
            upto = min(start + length, longest + 1)
            before = tree.below(low, high, np.minimum(block + start, n - 1))
            # No block that has a copy ends at the last symbol, so a window cut there loses nothing but n - 1.
            count = np.where(block + start < n, tree.below(low, high, np.minimum(block + upto, n - 1)) - before, 0)
            some = np.flatnonzero(count > 0)
            i, many, a, b = block[some], count[some], low[some], high[some]
            first = tree.nth(a, b, before[some])
            second = tree.nth(a, b, before[some] + np.minimum(many, 2) - 1)
            gap = second - first
            # A progression that continues the block's own repetition has only multiples of its period.
            inside = many > 2
            inside[inside] = (
                i[inside] + gap[inside] + factors.common_after(i[inside], i[inside] + gap[inside])
                >= first[inside] + (many[inside] - 1) * gap[inside] + length
            )
            found.append(np.column_stack([i[inside], gap[inside]]))
            i, many, first, gap = i[~inside], many[~inside], first[~inside], gap[~inside]
            nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            found.append(np.column_stack([np.repeat(i, many), np.repeat(first - i, many) + nth * np.repeat(gap, many)]))
    return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), dtype=np.int64)


def find_runs(symbols: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """``start, length, period`` of all runs, by start and period."""
    if len(symbols) < shortest:
        return np.zeros((0, 3), dtype=np.int64)
    factors = Factors.of(symbols)
    place, period = _candidates(factors).T
    start = place - factors.common_before(place, place + period)
    length = place + period + factors.common_after(place, place + period) - start
    runs = np.column_stack([start, length, period])[length >= np.maximum(shortest, 2 * period)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # Multiples of a run's period hold over the same stretch.
    again = np.append(False, (runs[1:, :2] == runs[:-1, :2]).all(axis=1)) if len(runs) else np.zeros(0, dtype=bool)
    runs = runs[~again]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, text``: each text's runs, and its words with every run cut down to one period.

    ``runs`` lists ``start`` (number of its first word, from 0), ``length`` and
    ``period`` in words, by start and period.  A run holds its smallest period at
    least twice and 12 words or more, and goes on as far as the period holds.  A null
    or empty text has no words and no runs.  One row is returned for each row of
    ``documents``; other columns are ignored.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = "array<struct<start: bigint, length: bigint, period: bigint>>"
    return texts.mapInArrow(_collapsed, f"doc_id {dict(texts.dtypes)['doc_id']}, n_words bigint, runs {kind}, text string")


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = find_words(batch.column("text"), PLAIN)
        # A word of another text is another symbol, so no run goes on into the next text.
        symbols = mix(words.hash ^ mix(words.text.astype(np.uint64) + np.uint64(1)))
        places = _words_of_repeating_texts(symbols, words.text, words.first)
        runs = find_runs(np.unique(symbols[places], return_inverse=True)[1])
        runs[:, 0] = places[runs[:, 0]]
        change = np.zeros(len(symbols) + 1, dtype=np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        text = words.text[runs[:, 0]]
        offsets = np.append(0, np.cumsum(np.bincount(text, minlength=batch.num_rows)))
        values = [runs[:, 0] - words.first[text], runs[:, 1], runs[:, 2]]
        structs = pa.StructArray.from_arrays([pa.array(v) for v in values], ["start", "length", "period"])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(words.counts.astype(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs),
                words.kept(np.cumsum(change[:-1]) == 0),
            ],
            ["doc_id", "n_words", "runs", "text"],
        )


def _words_of_repeating_texts(symbols: np.ndarray, text: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Places of all words of the texts in which a shortest block occurs twice; others hold no run."""
    m = max(0, len(symbols) - _BLOCK + 1)
    block = np.zeros(m, dtype=np.uint64)
    for k in range(_BLOCK):
        block = mix(block ^ symbols[k : k + m])
    order = np.argsort(block)
    repeats = np.zeros(len(first) - 1, dtype=bool)
    repeats[text[order[1:][block[order[1:]] == block[order[:-1]]]]] = True
    return np.flatnonzero(repeats[text])
