"""Tell the language of texts by the rank order of their n-grams.

A language's profile is the list of its most frequent runs of one to three
letters.  A text is compared with every profile by how far its own most frequent
runs are out of place there; the nearest profile names its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm.wordhash import slices

#: N-grams in a profile.
PROFILE_SIZE = 300
#: Profiles are sent to every task; this bounds their size.
MAX_LANGUAGES = 2000
UNKNOWN = "und"

_PIECE = 1 << 20
_BITS = 21  # of a code point


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, dtype=np.int64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The runs of one to three letters in a text, packed into numbers, and how often each occurs.

    Words are set off by one gap, which counts as a letter beside others.
    """
    parts = []
    for at in range(0, len(text), _PIECE):
        codes = np.frombuffer(text[at : at + _PIECE].encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letters = np.zeros(len(codes) + 2, dtype=np.int64)
        letters[1:-1] = _letters()[codes]
        kept = np.ones(len(letters), dtype=bool)
        kept[1:] = (letters[1:] > 0) | (letters[:-1] > 0)
        one = letters[kept]
        two = (one[:-1] << _BITS) | one[1:]
        three = (two[:-1] << _BITS) | one[2:]
        grams = np.concatenate([one[one > 0], two[(one[:-1] > 0) | (one[1:] > 0)], three[one[1:-1] > 0]])
        parts.append(np.unique(grams, return_counts=True))
    if len(parts) == 1:
        return parts[0]
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return grams, np.bincount(where, np.concatenate([p[1] for p in parts])).astype(np.int64)


def language_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """``lang, gram, rank``: the ``size`` most frequent n-grams of each language in ``text, lang`` rows.

    Rows with a null language are ignored.  Ties go by the n-gram's letters.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts: dict[str, list[str]] = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                if text:
                    texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                grams, counts = ngram_counts("\n".join(own))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"]
                )

    rows = labelled.filter(F.col("lang").isNotNull()).select(*[F.col(c).cast("string").alias(c) for c in ("text", "lang")])
    totals = rows.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("n").desc(), "gram"))
    return totals.withColumn("rank", rank).filter(F.col("rank") <= size).select("lang", "gram", "rank")


class Profiles:
    """The ranks of every profile's n-grams, side by side."""

    def __init__(self, rows: list[tuple[str, int, int]], size: int):
        self.size = size
        self.languages = sorted({r[0] for r in rows})
        self.grams = np.unique(np.array([r[1] for r in rows], dtype=np.int64))
        self.ranks = np.full((len(self.grams), len(self.languages)), -1, dtype=np.int32)
        column = {lang: i for i, lang in enumerate(self.languages)}
        for lang, gram, rank in rows:
            self.ranks[np.searchsorted(self.grams, gram), column[lang]] = rank - 1

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language whose profile is least out of place, and how well it fits, from 0 to 1."""
        grams, counts = ngram_counts(text or "")
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        top = grams[np.lexsort((grams, -counts))[: self.size]]
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == top)[:, None], self.ranks[at], -1)
        away = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top))[:, None]))
        distance = away.sum(axis=0)
        best = int(distance.argmin())
        return self.languages[best], 1.0 - float(distance[best]) / (self.size * len(top))


def predict_language(documents: DataFrame, profiles: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """``doc_id, lang_pred, score``: the language of each whole text.

    ``score`` is 1 for a text whose n-grams stand where the profile has them and
    0 for one that shares none with it.  A text that is null or has no letters is
    ``und`` with score 0, as is every text when there are no profiles.  One row is
    returned for each row of ``documents``; other columns are ignored.
    """
    languages = profiles.select("lang").distinct().count()
    if languages > MAX_LANGUAGES:
        raise ValueError(f"{languages} languages; at most {MAX_LANGUAGES} profiles can be compared")
    known = Profiles([tuple(r) for r in profiles.select("lang", "gram", "rank").collect()], size)
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [known.nearest(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found]), pa.array([f[1] for f in found])],
                ["doc_id", "lang_pred", "score"],
            )

    return texts.mapInArrow(predict, f"doc_id {dict(texts.dtypes)['doc_id']}, lang_pred string, score double")
