"""Words of texts and their 64-bit hashes, computed for whole Arrow columns at once.

Texts are handled as UTF-8 bytes: every separator is an ASCII character, so byte
positions cut words exactly where code points would.  A word's hash is a
polynomial over its bytes, read off running sums, and then mixed; equal words
have equal hashes in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; bounds the memory of a text of any length.
CHUNK_BYTES = 1 << 17
#: Bytes of text handed out at a time by ``slices``; a longer text comes alone.
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_WRAP = (1 << 64) - 1


@dataclass(frozen=True)
class Alphabet:
    """Which bytes separate words, and the value each byte has in a hash."""

    separator: np.ndarray
    value: np.ndarray


def alphabet(separators: bytes, fold_case: bool, seed: int = 0) -> Alphabet:
    """Words are runs of bytes outside ``separators``; ``fold_case`` equates A-Z with a-z.

    Another ``seed`` gives another, independent hash of the same words.
    """
    separator = np.zeros(256, dtype=bool)
    separator[list(separators)] = True
    value = mix(np.arange(1, 257, dtype=np.uint64) + np.uint64(seed << 8))
    if fold_case:
        value[ord("A") : ord("Z") + 1] = value[ord("a") : ord("z") + 1]
    return Alphabet(separator, value)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of pairs of words, given those of their words; the same as ``Words.windows(2)`` has."""
    return mix(first * np.uint64(_BASE) + second)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP = _powers(_BASE, CHUNK_BYTES)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), CHUNK_BYTES)


@dataclass(frozen=True)
class Words:
    """All words of some texts, in order.

    ``text`` is the index of the text a word belongs to, ``start`` and ``end``
    are byte positions in ``data``, ``offsets[i]`` is where text ``i`` starts
    there, and ``first[i]`` is the number of words before it (both have one entry
    more than there are texts).
    """

    data: np.ndarray
    offsets: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    letters: Alphabet

    @cached_property
    def hash(self) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end, self.letters)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words, and whether each run stays inside one text."""
        m = max(0, len(self.hash) - n + 1)
        total = np.zeros(m, dtype=np.uint64)
        for k in range(n):
            total *= np.uint64(_BASE)
            total += self.hash[k : k + m]
        return mix(total), self.text[:m] == self.text[n - 1 : n - 1 + m]

    def kept(self, keep: np.ndarray) -> pa.Array:
        """Each text's words marked in ``keep``, joined by one space."""
        start, end, text = self.start[keep], self.end[keep], self.text[keep]
        edges = np.zeros(len(self.data) + 1, dtype=np.int8)
        edges[start] += 1
        edges[end] -= 1
        stays = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
        gap = end[:-1][text[1:] == text[:-1]]  # the separator after a word that another follows
        stays[gap] = True
        data = self.data.copy()
        data[gap] = ord(" ")
        sizes = np.append(0, np.cumsum(stays))[self.offsets]
        return pa.LargeStringArray.from_buffers(
            len(sizes) - 1, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[stays])
        ).cast(pa.string())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offsets of its texts; a null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, letters: Alphabet) -> Words:
    """Cut every text of a string column into words; a null has none."""
    data, offsets = text_bytes(texts)
    inside = ~letters.separator[data]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(data, offsets, text, start, end, first, letters)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, letters: Alphabet) -> np.ndarray:
    """Hashes of the non-empty byte spans ``start`` to ``end``, which follow one another."""
    out = np.empty(len(start), dtype=np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + CHUNK_BYTES - 1, side="right")))
        low, high = int(start[i]), int(end[j - 1])
        if high - low >= CHUNK_BYTES:  # one word longer than a chunk
            out[i] = _long_hash(data[low:high], letters)
        else:
            sums = np.zeros(high - low + 1, dtype=np.uint64)
            np.cumsum(letters.value[data[low:high]] * _UP[: high - low], out=sums[1:])
            s, e = start[i:j] - low, end[i:j] - low
            out[i:j] = (sums[e] - sums[s]) * _DOWN[s]
        i = j
    return mix(out)


def _long_hash(word: np.ndarray, letters: Alphabet) -> int:
    total, scale = 0, 1
    for at in range(0, len(word), CHUNK_BYTES):
        part = letters.value[word[at : at + CHUNK_BYTES]]
        total += scale * int((part * _UP[: len(part)]).sum(dtype=np.uint64))
        scale = scale * pow(_BASE, CHUNK_BYTES, 1 << 64) & _WRAP
    return total & _WRAP


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows holding about ``size`` bytes of text each."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
            yield batch.slice(at, upto - at)
            at = upto


#: Words are what lies between white space; case counts.
PLAIN = alphabet(b" \t\n\x0b\x0c\r", fold_case=False)
#: As PLAIN, with A-Z read as a-z.
FOLDED = alphabet(b" \t\n\x0b\x0c\r", fold_case=True)
#: Words are runs of digits, ASCII letters (case folded) and all non-ASCII characters.
LETTERS = alphabet(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)
