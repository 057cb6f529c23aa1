"""Cuckoo filters: small sets of 64-bit keys that can forget what they hold.

A key leaves a 16-bit fingerprint in one of two buckets of four slots.  A key
that was added is always found; one that wasn't is found about once in 8,000
times for each table of the filter.
"""

from __future__ import annotations

import numpy as np

from linemill.llm.wordhash import mix

_SLOTS = 4
_LOAD = 0.8
_ROUNDS = 500


class CuckooFilter:
    """A filter that grows by opening another table when its last one is full."""

    def __init__(self, tables: list[np.ndarray] | None = None):
        self.tables = tables or []

    @staticmethod
    def from_bytes(data: bytes) -> CuckooFilter:
        tables, at = [], 0
        while at < len(data):
            slots = int.from_bytes(data[at : at + 8], "little")
            table = np.frombuffer(data, np.uint16, slots, at + 8).reshape(-1, _SLOTS).copy()
            tables.append(table)
            at += 8 + 2 * slots
        return CuckooFilter(tables)

    def to_bytes(self) -> bytes:
        return b"".join(t.size.to_bytes(8, "little") + t.tobytes() for t in self.tables)

    def add(self, keys: np.ndarray) -> None:
        """Add distinct keys that the filter doesn't hold yet."""
        if not len(keys):
            return
        if self.tables:
            last = self.tables[-1]
            if np.count_nonzero(last) + len(keys) <= _LOAD * last.size:
                grown = last.copy()
                if _place(grown, keys):
                    self.tables[-1] = grown
                    return
        buckets = 1 << int(np.ceil(np.log2(max(len(keys), sum(t.size for t in self.tables)) / (_LOAD * _SLOTS) + 1)))
        while not _place(table := np.zeros((buckets, _SLOTS), np.uint16), keys):
            buckets *= 2
        self.tables.append(table)

    def __contains__(self, key: int) -> bool:
        return bool(self.contains(np.array([key], np.uint64))[0])

    def contains(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), dtype=bool)
        for table in self.tables:
            mark, home = _locate(keys, len(table))
            for bucket in (home, _other(home, mark, len(table))):
                found |= (table[bucket] == mark[:, None]).any(axis=1)
        return found

    def remove(self, keys: np.ndarray) -> None:
        """Forget distinct keys that were added before."""
        left = keys
        for table in reversed(self.tables):
            mark, home = _locate(left, len(table))
            done = np.zeros(len(left), dtype=bool)
            for bucket in (home, _other(home, mark, len(table))):
                todo = np.flatnonzero(~done)
                while len(todo):  # one key of a bucket at a time
                    _, first = np.unique(bucket[todo], return_index=True)
                    now = todo[first]
                    held = table[bucket[now]] == mark[now][:, None]
                    hit = held.any(axis=1)
                    table[bucket[now[hit]], held[hit].argmax(axis=1)] = 0
                    done[now[hit]] = True
                    todo = np.delete(todo, first)
            left = left[~done]


def _locate(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    spread = mix(keys.astype(np.uint64))
    mark = (spread >> np.uint64(48)).astype(np.uint16)
    mark[mark == 0] = 1
    return mark, (spread & np.uint64(buckets - 1)).astype(np.int64)


def _other(bucket: np.ndarray, mark: np.ndarray, buckets: int) -> np.ndarray:
    """The second bucket of a fingerprint; applied twice it gives the first again."""
    return bucket ^ (mix(mark.astype(np.uint64)) & np.uint64(buckets - 1)).astype(np.int64)


def _place(table: np.ndarray, keys: np.ndarray) -> bool:
    """Put all keys into ``table``, moving others to their second bucket; False if it is too full."""
    mark, bucket = _locate(keys, len(table))
    for turn in range(_ROUNDS):
        _, first = np.unique(bucket, return_index=True)
        slots = table[bucket[first]]
        free = slots == 0
        room = free.any(axis=1)
        table[bucket[first[room]], free[room].argmax(axis=1)] = mark[first[room]]
        stuck = first[~room]
        if turn % 2:
            slot = turn // 2 % _SLOTS
            moved = table[bucket[stuck], slot]
            table[bucket[stuck], slot] = mark[stuck]
            mark[stuck] = moved
        bucket[stuck] = _other(bucket[stuck], mark[stuck], len(table))
        left = np.delete(np.arange(len(mark)), first[room])
        mark, bucket = mark[left], bucket[left]
        if not len(mark):
            return True
    return False
