"""Rate documents with a conditional random field over their lines.

The field labels every line good or bad from the line's own look, its
neighbours' and the labels next to it.  A document's score is the share of its
text in good lines, each line counted by its length and by how likely it is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.wordhash import PLAIN, find_words, mix, slices, text_bytes

#: Documents that the field is fitted on, drawn from all labelled ones, and their most lines.
TRAINING_DOCUMENTS = 4000
TRAINING_LINES = 500
GOOD = 0.7

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>@^~=+_{}[]\\/", b"!?", b".,;:'\"()-", b" \t\r"]
_FEATURES = len(_CLASSES) + 5


@dataclass(frozen=True)
class LineField:
    """Weights of the features, and how strongly neighbouring lines hold together."""

    weights: np.ndarray
    bond: float

    def scores(self, lines: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
        """For each document, the length-weighted mean of its lines' chances to be good."""
        lean = with_neighbours(lines, first) @ self.weights
        forward, backward = _messages(lean, first, self.bond)
        good = 1 / (1 + np.exp(-np.clip(forward + backward, -50, 50)))
        return np.add.reduceat(good * length, first[:-1]) / np.add.reduceat(length, first[:-1])


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row of features for each line, each line's length, and each text's first line."""
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == ord("\n"))
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
    first = np.append(0, np.cumsum(np.diff(np.searchsorted(breaks, offsets)) + 1))
    length = (end - start).astype(np.float64)
    features = np.ones((len(start), _FEATURES))
    for k, members in enumerate(_CLASSES):
        table = np.zeros(256, dtype=bool)
        table[list(members)] = True
        upto = np.append(0, np.cumsum(table[data]))
        features[:, k + 1] = 10 * np.sqrt((upto[end] - upto[start]) / np.maximum(length, 1))
    words = find_words(texts, PLAIN)
    line = np.searchsorted(start, words.start, side="right") - 1
    n_words = np.maximum(np.bincount(line, minlength=len(start)), 1)
    again = (line[1:] == line[:-1]) & (words.hash[1:] == words.hash[:-1])
    features[:, -4] = 10 * np.sqrt(np.bincount(line[1:][again], minlength=len(start)) / n_words)
    different = np.unique(mix(words.hash ^ mix(line.astype(np.uint64))), return_index=True)[1]
    features[:, -3] = np.bincount(line[different], minlength=len(start)) / n_words
    features[:, -2] = np.log1p(length)
    features[:, -1] = length == 0
    return features, length + 1, first


def with_neighbours(lines: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the lines before and after it."""
    before, after = np.zeros_like(lines), np.zeros_like(lines)
    before[1:], after[:-1] = lines[:-1], lines[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.hstack([lines, before, after])


def _messages(lean: np.ndarray, first: np.ndarray, bond: float) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of every line from what stands up to it, and from what follows it."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    longer = np.searchsorted(-size[order], -np.arange(1, size.max(initial=0) + 1), side="right")
    pass_on = lambda odds: np.logaddexp(odds + bond, 0) - np.logaddexp(odds, bond)
    forward, backward = lean.copy(), np.zeros_like(lean)
    for step in range(1, len(longer)):
        at = first[order[: longer[step]]] + step
        forward[at] += pass_on(forward[at - 1])
    for step in range(len(longer) - 1, 0, -1):
        at = first[order[: longer[step]]] + step
        backward[at - 1] = pass_on(backward[at] + lean[at])
    return forward, backward


def fit_field(lines: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 300) -> LineField:
    """Fit to documents whose lines all have the document's label, by gradient ascent on the likelihood."""
    inputs = with_neighbours(lines, first)
    scale = inputs.std(axis=0) + 1e-3
    inputs = inputs / scale
    label = np.repeat(labels, np.diff(first)).astype(np.float64)
    follows = np.ones(len(lines), dtype=bool)
    follows[first[:-1]] = False
    follows = np.flatnonzero(follows)
    value = np.zeros(inputs.shape[1] + 1)
    mean, spread = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        lean, bond = inputs @ value[:-1], value[-1]
        forward, backward = _messages(lean, first, bond)
        good = 1 / (1 + np.exp(-np.clip(forward + backward, -50, 50)))
        a, b = forward[follows - 1], (lean + backward)[follows]
        alike, other = np.logaddexp(a + b + bond, bond), np.logaddexp(a, b)
        apart = 1 / (1 + np.exp(np.clip(alike - other, -50, 50)))
        slope = np.append(inputs.T @ (label - good), apart.sum()) / max(len(lines), 1) - 1e-3 * value
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        value = value + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return LineField(value[:-1] / scale, float(value[-1]))


def learn_quality(documents: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCUMENTS) -> LineField:
    """A field fitted on ``sample`` labelled documents of at most ``TRAINING_LINES`` lines.

    ``labels`` has ``doc_id, quality`` with 1 for good and 0 for bad; other rows
    are ignored.  Without any, every document gets a score of a half.
    """
    drawn = labels.filter("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines, _, first = line_features(batch.column("text"))
            rows = [lines[a:b].tobytes() if b - a <= TRAINING_LINES else None for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(rows, pa.binary())], ["quality", "lines"])

    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), "doc_id")
    rows = texts.select("text", F.col("quality").cast("int").alias("quality")).mapInArrow(features, "quality int, lines binary")
    rows = sorted((r[0], bytes(r[1])) for r in rows.filter("lines is not null").collect())
    if not rows:
        return LineField(np.zeros(3 * _FEATURES), 0.0)
    lines = [np.frombuffer(r[1]).reshape(-1, _FEATURES) for r in rows]
    first = np.append(0, np.cumsum([len(x) for x in lines]))
    return fit_field(np.concatenate(lines), first, np.array([r[0] for r in rows]))


def score_quality(documents: DataFrame, field: LineField) -> DataFrame:
    """``doc_id, score``: from 0 for a document of bad lines to 1 for one of good lines.

    A null or empty text is one empty line.  One row is returned for each row of
    ``documents``; other columns are ignored.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = field.scores(*line_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return texts.mapInArrow(score, f"doc_id {dict(texts.dtypes)['doc_id']}, score double")


def keep_good(documents: DataFrame, field: LineField, least: float = 0.5) -> DataFrame:
    """The documents, all columns kept, that score ``least`` or more.

    By default that leaves out only documents that are rather bad than good, not
    those between them and the ones called good (from ``GOOD`` on): what is dropped
    here is lost, and later stages still look at the rest.
    """
    text = f"c{documents.columns.index('text')}"

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column=text):
            yield batch.filter(pa.array(field.scores(*line_features(batch.column(text))) >= least))

    # Plain names on the way, as a name with a dot can't be looked up.
    plain = documents.toDF(*[f"c{k}" for k in range(len(documents.columns))])
    return plain.mapInArrow(keep, plain.schema).toDF(*documents.columns)
