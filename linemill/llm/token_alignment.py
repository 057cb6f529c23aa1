"""Align the tokens of two tokenizers over a corpus, to carry embeddings or scores from one to the other.

Copies of a text are brought together by a shuffle on the full text, so each
different text is tokenized and aligned once, and what it adds to the counts is
weighted by its number of copies.  Both token sequences of a text are stored, which
makes the second look, when all counts are known, far cheaper than the first.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, reduce

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.wordhash import SLICE_BYTES, slices, text_bytes
from linemill.operators.skew import join_totals
from linemill.session import checkpointed, work_path

BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How the byte-level vocabulary cuts a text before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pairs of tokens whose counts are sent to every task at a time; with more, texts are read again.
PAIRS_AT_A_TIME = 4_000_000
#: Pairs that a task counts before it hands them on.
_PAIRS_HELD = 2_000_000


@dataclass(frozen=True)
class TokenBytes:
    """The bytes of every token of a vocabulary, one after the other."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> TokenBytes:
        sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        return cls(np.frombuffer(b"".join(tokens), dtype=np.uint8), np.cumsum(sizes) - sizes, sizes)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        return self.data[np.repeat(self.starts[ids] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]


class Tokenizers:
    """A byte-level BPE vocabulary (first) and a SentencePiece model (second)."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as file:
            described = json.load(file)
        special = {t["content"] for t in described["added_tokens"]}
        vocabulary = {t: i for t, i in described["model"]["vocab"].items() if t not in special}
        # Printable Latin-1 characters stand for their own byte, the characters from 256 on for the others.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items()}
        self._first = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self.first_bytes = TokenBytes.of(tokens)
        self._second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_MODEL))
        self.second_bytes = TokenBytes.of([self._piece_bytes(i) for i in range(self._second.get_piece_size())])

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._second.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Both token sequences of a space and the text; both are empty if one doesn't spell it out."""
        first = np.array(self._first.encode_ordinary(" " + text), dtype=np.int64)
        second = np.array(self._second.encode(text, num_threads=1), dtype=np.int64)
        spelled = np.frombuffer(b" " + text.encode(), dtype=np.uint8)
        same = all(np.array_equal(t.joined(ids), spelled) for t, ids in ((self.first_bytes, first), (self.second_bytes, second)))
        return (first, second) if same else (first[:0], second[:0])


@lru_cache(maxsize=1)
def tokenizers(folder: str | None) -> Tokenizers:
    """The tokenizers of a folder, by default that named by TOKENIZER_DIR on the machine that runs the task."""
    return Tokenizers(folder or os.environ["TOKENIZER_DIR"])


@dataclass(frozen=True)
class Alignment:
    """How the tokens of some texts, one text after the other, lie over each other.

    ``ends_a`` and ``ends_b`` are the byte positions where tokens end, and
    ``text_ends`` those where texts end.
    """

    a: np.ndarray
    b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray
    text_ends: np.ndarray

    @classmethod
    def of(cls, a: np.ndarray, b: np.ndarray, texts: np.ndarray, known: Tokenizers) -> Alignment:
        """``texts`` holds the number of bytes of each text."""
        return cls(a, b, np.cumsum(known.first_bytes.sizes[a]), np.cumsum(known.second_bytes.sizes[b]), np.cumsum(texts))

    @cached_property
    def _marks(self) -> tuple[np.ndarray, np.ndarray]:
        size = int(self.text_ends[-1]) + 1 if len(self.text_ends) else 1
        marks = np.zeros((2, size), dtype=bool)
        marks[0, self.ends_a] = marks[1, self.ends_b] = True
        return marks[0], marks[1]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Indices of the first and second token of every overlapping pair, and the byte where its overlap ends."""
        in_a, in_b = self._marks
        # Between two neighbouring token ends lies the overlap of exactly one pair.
        ends = np.flatnonzero(in_a | in_b)
        first = np.cumsum(in_a[ends]) - in_a[ends]
        second = np.cumsum(in_b[ends]) - in_b[ends]
        return first, second, ends

    def per_text(self, ends: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """For each text how many of ``ends`` lie in it, or the sum of their weights."""
        sums = np.arange(len(ends) + 1) if weights is None else np.append(0, np.cumsum(weights))
        return np.diff(sums[np.searchsorted(ends, self.text_ends, side="right")], prepend=0)

    def group_ends(self) -> np.ndarray:
        """The byte positions where tokens of both sequences end."""
        return np.flatnonzero(self._marks[0] & self._marks[1])

    def written_groups(self) -> list[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        groups = self.group_ends()
        group_a, group_b = (np.searchsorted(groups, ends) for ends in (self.ends_a, self.ends_b))
        # A group's tokens follow those of all groups before it, first ones before second ones.
        before_b = np.searchsorted(group_b, group_a)
        upto_a = np.searchsorted(group_a, group_b, side="right")
        place_a, place_b = np.arange(len(self.a)) + before_b, np.arange(len(self.b)) + upto_a
        token = np.empty(len(self.a) + len(self.b), dtype=np.int64)
        token[place_a], token[place_b] = self.a, self.b
        after = np.full(len(token), ord(","), dtype=np.uint8)
        after[place_a[np.append(group_a[1:] != group_a[:-1], True)[: len(group_a)]]] = ord("|")
        after[place_b[np.append(group_b[1:] != group_b[:-1], True)[: len(group_b)]]] = ord(";")
        digits, sizes = _digits(max(int(token.max(initial=0)) + 1, 1 << 16))
        shown = np.column_stack([digits[token], after])
        used = np.arange(shown.shape[1] - 1) < sizes[token][:, None]
        data = shown[np.column_stack([used, np.ones(len(token), dtype=bool)])].tobytes()
        tokens = np.cumsum(self.per_text(self.ends_a) + self.per_text(self.ends_b))
        ends = np.append(0, np.cumsum(sizes[token] + 1))[tokens]
        return [data[low : max(low, high - 1)] for low, high in zip(np.append(0, ends), ends)]


@lru_cache(maxsize=1)
def _digits(upto: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of all numbers below ``upto``, and how many each has."""
    written = np.arange(upto).astype(bytes)
    return written.view(np.uint8).reshape(upto, -1), np.char.str_len(written)


def _counted(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once, with the sum of its counts."""
    order = np.argsort(pairs, kind="stable")
    pairs, counts = pairs[order], counts[order]
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
    return pairs[first], np.add.reduceat(counts, first) if len(first) else counts


_MEASURES = "text_key binary, copies bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
_ALIGNED = f"{_MEASURES}, n_bytes bigint, a binary, b binary, pairs array<bigint>, counts array<bigint>"


def align_texts(texts: DataFrame, folder: str | None = None) -> DataFrame:
    """Tokenize and align rows of ``text_key, text, copies``.

    Returns a row for each text, with both token sequences, and rows without a
    ``text_key`` that hold counts of linked pairs.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizers(folder)
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in slices(batches):
            a, b = zip(*[known.encode(text) for text in batch.column("text").to_pylist()])
            n_a, n_b = (np.array([len(x) for x in side], dtype=np.int64) for side in (a, b))
            n_bytes = np.where(n_a > 0, 1 + np.diff(text_bytes(batch.column("text"))[1]), 0)
            over = Alignment.of(np.concatenate(a), np.concatenate(b), n_bytes, known)
            first, second, ends = over.links()
            n_links, copies = over.per_text(ends), batch.column("copies").to_numpy()
            held.append(_counted(_pair(over.a[first], over.b[second]), np.repeat(copies, n_links)))
            if sum(len(p) for p, _ in held) > _PAIRS_HELD:
                held = [_counted(*map(np.concatenate, zip(*held)))]
                if len(held[0][0]) > _PAIRS_HELD // 2:
                    yield _pair_row(*held.pop())
            digests = [hashlib.sha256(groups).hexdigest() if groups else "" for groups in over.written_groups()]
            numbers = [pa.array(x) for x in (n_a, n_b, over.per_text(over.group_ends()), n_links)]
            stored = [
                pa.array([x.astype(_kind(t)).tobytes() for x in side], pa.binary())
                for side, t in ((a, known.first_bytes), (b, known.second_bytes))
            ]
            none = [pa.nulls(batch.num_rows, pa.list_(pa.int64()))] * 2
            key = [batch.column("text_key"), batch.column("copies")]
            yield pa.RecordBatch.from_arrays(
                [*key, *numbers, pa.array(digests, pa.string()), pa.array(n_bytes), *stored, *none], _names(_ALIGNED)
            )
        if held:
            yield _pair_row(*_counted(*map(np.concatenate, zip(*held))))

    return texts.mapInArrow(align, _ALIGNED)


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _kind(tokens: TokenBytes) -> np.dtype:
    """The smallest number type that holds every id of a vocabulary."""
    return np.min_scalar_type(len(tokens.sizes))


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a << 32) | b


def _pair_row(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    none = [pa.binary(), *[pa.int64()] * 5, pa.string(), pa.int64(), pa.binary(), pa.binary()]
    lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x, pa.int64())) for x in (pairs, counts)]
    return pa.RecordBatch.from_arrays([*(pa.nulls(1, kind) for kind in none), *lists], _names(_ALIGNED))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, count, best``: how many links hold each pair of ids, and whether no other has more with that second id."""
    found = aligned.filter("pairs is not null").select(F.inline(F.arrays_zip("pairs", "counts")))
    counted = found.groupBy(F.col("pairs").alias("pair")).agg(F.sum("counts").alias("count"))
    second = F.col("pair").bitwiseAND((1 << 32) - 1)
    counted = counted.withColumn("second", second)
    # One row for each id of the second vocabulary.
    most = F.broadcast(counted.groupBy("second").agg(F.max("count").alias("most")))
    return counted.join(most, "second").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def _scored(aligned: DataFrame, pairs: pa.Table, folder: str | None) -> DataFrame:
    """Each text's measures with ``n_best`` and ``count_sum`` over the links that are among ``pairs``, which are sorted."""
    shared = aligned.sparkSession.sparkContext.broadcast([pairs.column(c).to_numpy() for c in ("pair", "count", "best")])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizers(folder)
        pair, count, best = shared.value
        # The most frequent pair of each first id settles most links without a search.
        a = pair >> 32
        usual = np.zeros(len(known.first_bytes.sizes), dtype=np.int64)
        order = np.argsort(count, kind="stable")
        usual[a[order]] = order
        for batch in slices(batches, SLICE_BYTES // 2, column="a"):
            a, b = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=_kind(t)).astype(np.int64)
                for c, t in (("a", known.first_bytes), ("b", known.second_bytes))
            )
            over = Alignment.of(a, b, batch.column("n_bytes").to_numpy(), known)
            first, second, ends = over.links()
            wanted = _pair(a[first], b[second])
            at = usual[a[first]]
            rest = np.flatnonzero(pair[at] != wanted)
            at[rest] = np.minimum(np.searchsorted(pair, wanted[rest]), len(pair) - 1)
            here = pair[at] == wanted
            sums = [over.per_text(ends, np.where(here, values[at], 0).astype(np.int64)) for values in (best, count)]
            kept = [batch.column(c) for c in _names(_MEASURES)]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, sums)], [*_names(_MEASURES), "n_best", "count_sum"])

    return aligned.mapInArrow(score, f"{_MEASURES}, n_best bigint, count_sum bigint")


def align_documents(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id`` and how the two tokenizations of each document's text lie over each other.

    * ``n_a``, ``n_b``: tokens of the byte-level and the SentencePiece vocabulary, of a space and the text;
    * ``n_groups``, ``groups_sha256``: the pieces between places where tokens of both end, and their digest;
    * ``n_links``: pairs of tokens that overlap;
    * ``n_best``: links to the first token that a second one is linked with most often in the corpus, ties included;
    * ``count_sum``: over all links, how often the corpus links these two ids.

    A null or empty text, or one that a tokenizer can't spell out, has zeros and an
    empty digest.  Copies of a text count each time.  One row is returned for each
    row of ``documents``; other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    key = F.unhex(F.sha2("text", 256)).alias("text_key")
    different = texts.filter("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    aligned = _stored(align_texts(different.select(key, "text", "copies"), folder), "aligned-texts")
    counts = _stored(pair_counts(aligned), "linked-pairs")
    tokens = aligned.filter("text_key is not null").drop("pairs", "counts")

    parts = max(1, -(-counts.count() // PAIRS_AT_A_TIME))
    scored = []
    for part in range(parts):
        chosen = counts.filter(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part)
        scored.append(_scored(tokens, chosen.toArrow().sort_by("pair"), folder))
    totals = [F.sum(c).alias(c) for c in ("n_best", "count_sum")]
    measured = reduce(DataFrame.unionByName, scored)
    measured = checkpointed(measured.groupBy(*_names(_MEASURES)).agg(*totals) if parts > 1 else measured)

    keyed = checkpointed(texts.select("doc_id", F.when(F.col("text") != "", key).alias("text_key")))
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    found = join_totals(keyed, measured, "text_key", "copies").select("doc_id", *columns, "groups_sha256")
    without = keyed.filter("text_key is null").select("doc_id", *[F.lit(0).cast("bigint").alias(c) for c in columns], F.lit("").alias("groups_sha256"))
    return found.unionByName(without)


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new folder under the checkpoint directory and read from there."""
    path = work_path(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)
