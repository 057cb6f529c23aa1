"""Remove passages that another document already holds word for word.

Two documents that share a passage seldom hold it at the same word positions.
A difference cover of a period contains, for any two positions, a common shift
that brings both onto it; so hashing short runs of words only at cover positions
still leaves every shared passage with an aligned anchor in both documents.
Anchors that occur in one document are dropped, and the rest are extended to
whole windows, of which each keeps its first document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm.wordhash import PLAIN, Words, find_words, mix, slices

#: Words of the shortest passage that counts as repeated.
WINDOW = 13
PERIOD = 7
#: Differences of these give every number modulo the period.
COVER = (0, 1, 3)


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the anchors and their hashes: runs short enough to fit at any shift."""
    hashes, inside = words.windows(window - PERIOD + 1)
    at = np.arange(len(hashes)) - words.first[words.text[: len(hashes)]]
    place = np.flatnonzero(inside & np.isin(np.arange(PERIOD), COVER)[at % PERIOD])
    # Anchors only pick candidates, so 48 bits do, and make the largest shuffle smaller.
    return place, (hashes[place] >> np.uint64(16)).view(np.int64)


def shared_anchors(texts: DataFrame, window: int) -> DataFrame:
    """``doc_id, anchors``: the anchors of each document that other documents hold too."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"), PLAIN)
            place, anchor = _anchors(words, window)
            yield _distinct_rows(batch, words.text[place], anchor, "anchor")

    held = texts.mapInArrow(anchors, f"anchor bigint, doc_id {_id_type(texts)}")
    holders = Window.partitionBy("anchor")
    shared = held.select("*", F.min("doc_id").over(holders).alias("a"), F.max("doc_id").over(holders).alias("b"))
    return shared.filter("a < b").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """``doc_id, repeats``: hashes of the windows that also start in a document with a smaller id."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batch.filter(batch.column("anchors").is_valid()) for batch in batches):
            words = find_words(batch.column("text"), PLAIN)
            place, anchor = _anchors(words, window)
            place = place[_listed(batch.column("anchors"), words.text[place], anchor)]
            hashes, inside = words.windows(window)
            near = np.zeros(len(hashes) + PERIOD, dtype=bool)
            for shift in range(PERIOD):  # every window that holds the anchor
                near[np.maximum(place - shift, 0)] = True
            start = np.flatnonzero(near[: len(hashes)] & inside)
            yield _distinct_rows(batch, words.text[start], hashes[start].view(np.int64), "window")

    # A left join, so that its shuffle of the texts serves the removal too.
    candidates = texts.join(shared_anchors(texts, window), "doc_id", "left").mapInArrow(
        extend, f"window bigint, doc_id {_id_type(texts)}"
    )
    first = F.min("doc_id").over(Window.partitionBy("window"))
    later = candidates.select("*", first.alias("first")).filter(F.col("doc_id") > F.col("first"))
    return later.groupBy("doc_id").agg(F.collect_list("window").alias("repeats"))


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: documents without passages that an earlier one holds.

    Words lie between white space.  A word is removed if a run of ``window``
    words around it also occurs in a document with a smaller doc_id, before
    anything is removed there; the others are joined by one space.  Runs are
    compared by 64-bit hashes: among 10^12 different runs, about one in ten
    million would be removed by mistake.

    One row is returned for each row of ``documents``.  A null or empty text has
    no words.  Rows sharing a doc_id are one document and aren't compared with
    each other; rows with a null doc_id are returned whole and aren't compared.
    Other columns are ignored.
    """
    if window < PERIOD:
        raise ValueError(f"a window has at least {PERIOD} words")
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"), PLAIN)
            hashes, inside = words.windows(window)
            start = np.flatnonzero(inside)
            start = start[_listed(batch.column("repeats"), words.text[start], hashes[start].view(np.int64))]
            edges = np.zeros(len(words.text) + 1, dtype=np.int32)
            edges[start] += 1
            edges[start + window] -= 1
            keep = np.cumsum(edges[:-1]) == 0
            left = np.bincount(words.text[keep], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts), pa.array(words.counts - left), words.kept(keep)],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return texts.join(repeated_windows(texts, window), "doc_id", "left").mapInArrow(
        remove, f"doc_id {_id_type(texts)}, n_words bigint, n_removed bigint, text string"
    )


def _id_type(texts: DataFrame) -> str:
    return dict(texts.dtypes)["doc_id"]


def _distinct_rows(batch: pa.RecordBatch, text: np.ndarray, value: np.ndarray, name: str) -> pa.RecordBatch:
    """``name, doc_id``: each value once for every text that has it; none for a null doc_id."""
    text, value = _distinct(text, value)
    rows = pa.RecordBatch.from_arrays([pa.array(value), batch.column("doc_id").take(pa.array(text))], [name, "doc_id"])
    return rows.filter(rows.column("doc_id").is_valid())


def _distinct(text: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    fresh = np.ones(len(text), dtype=bool)
    fresh[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return text[fresh], value[fresh]


def _listed(lists: pa.Array, text: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Whether each value stands in the list of its text."""
    listed = lists.flatten().to_numpy()
    owner = pc.list_parent_indices(lists).to_numpy()
    spread = lambda owner, value: mix(value.view(np.uint64) ^ mix(owner.astype(np.uint64)))
    return np.isin(spread(text, value), spread(owner, listed))

