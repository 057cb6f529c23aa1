"""Remove lines that other documents already hold, reversibly.

A line index keeps an exact table of references, one row for each (line key,
document).  Beside it stand cuckoo filters, one per shard of the key space,
with the keys that two or more documents hold.  Most lines occur once: their
filter says so, and only the others are looked up in the table.  Filters forget
keys as well as learn them, so taking documents out of the index gives the
lines they had displaced back to the documents that stay.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from linemill.llm.cuckoo import CuckooFilter
from linemill.llm.wordhash import FOLDED, PLAIN, alphabet, find_words, slices, span_hashes, text_bytes
from linemill.session import checkpointed

MIN_KEY_CHARS = 10
#: Shards of the key space.  A shard's filter takes about 3 bytes for each repeated line.
SHARDS = 4096

_FOLDED_AGAIN = alphabet(b"", fold_case=True, seed=1)
_KEY = ["key_a", "key_b"]


@dataclass(frozen=True)
class LineIndex:
    """``references``: key_a, key_b, doc_id, no row twice; ``filters``: shard, filter."""

    references: DataFrame
    filters: DataFrame

    def save(self, path: str) -> None:
        """Write the index to a new folder."""
        self.references.write.parquet(f"{path}/references")
        self.filters.write.parquet(f"{path}/filters")


def load_index(spark: SparkSession, path: str) -> LineIndex:
    return LineIndex(spark.read.parquet(f"{path}/references"), spark.read.parquet(f"{path}/filters"))


def empty_index(spark: SparkSession, doc_id_type: str = "bigint") -> LineIndex:
    return LineIndex(
        spark.createDataFrame([], f"key_a bigint, key_b bigint, doc_id {doc_id_type}"),
        spark.createDataFrame([], "shard int, filter binary"),
    )


class Lines:
    """The lines of some texts, in order: ``text``, ``start`` and ``end`` of each, and its key.

    A key is what is left of a line without white space at its ends and with A-Z
    in lower case.  ``keyed`` marks the lines whose key has ``min_chars`` code
    points or more; ``key_a`` and ``key_b`` are 128 bits of hash of these.
    """

    def __init__(self, texts: pa.Array, min_chars: int):
        self.data, offsets = text_bytes(texts)
        breaks = np.flatnonzero(self.data == ord("\n"))
        self.start = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
        self.end = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
        self.counts = np.diff(np.searchsorted(breaks, offsets)) + 1
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        words = find_words(texts, PLAIN)
        first = np.searchsorted(words.start, self.start)
        last = np.searchsorted(words.end, self.end, side="right") - 1
        self.keyed = np.flatnonzero(last >= first)
        start, end = words.start[first[self.keyed]], words.end[last[self.keyed]]
        chars = np.append(0, np.cumsum((self.data & 0xC0) != 0x80))
        long = chars[end] - chars[start] >= min_chars
        self.keyed, start, end = self.keyed[long], start[long], end[long]
        self.key_a = span_hashes(self.data, start, end, FOLDED).view(np.int64)
        self.key_b = span_hashes(self.data, start, end, _FOLDED_AGAIN).view(np.int64)


def line_references(documents: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """``key_a, key_b, doc_id``: which documents hold which lines of ``min_chars`` or more."""

    def references(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = Lines(batch.column("text"), min_chars)
            rows = np.column_stack([lines.text[lines.keyed], lines.key_a, lines.key_b])
            text, key_a, key_b = np.unique(rows, axis=0).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(key_a), pa.array(key_b), batch.column("doc_id").take(pa.array(text))], [*_KEY, "doc_id"]
            )

    texts = documents.filter(F.col("doc_id").isNotNull()).select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(references, f"key_a bigint, key_b bigint, doc_id {dict(texts.dtypes)['doc_id']}").distinct()


def add_documents(index: LineIndex, documents: DataFrame, min_chars: int = MIN_KEY_CHARS) -> LineIndex:
    """The index with the lines of ``documents`` too; lines it knows of already change nothing."""
    held = [*_KEY, "doc_id"]
    new = checkpointed(line_references(documents, min_chars).join(index.references, held, "left_anti"))
    changes = _crossing(index.references, new).filter("before < 2 and before + changed >= 2")
    return LineIndex(index.references.unionByName(new), _update_filters(index.filters, changes, add=True))


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index without the documents in ``doc_ids``, as if they had never been added."""
    gone = checkpointed(index.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi"))
    changes = _crossing(index.references, gone).filter("before >= 2 and before - changed < 2")
    left = checkpointed(index.references.join(gone, [*_KEY, "doc_id"], "left_anti"))
    return LineIndex(left, _update_filters(index.filters, changes, add=False))


def _crossing(references: DataFrame, changed: DataFrame) -> DataFrame:
    """For each key in ``changed``: documents that held it before, and documents that change."""
    touched = changed.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("changed"))
    before = references.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("before"))
    return touched.join(before, _KEY, "left").fillna(0, ["before"])


def _beside_filters(filters: DataFrame, keys: DataFrame) -> DataFrame:
    """Every shard's filter followed by the keys of that shard, in one task."""
    shard = F.pmod(F.col("key_a"), F.lit(SHARDS)).cast("int").alias("shard")
    rows = keys.select(shard, F.lit(None).cast("binary").alias("filter"), *_KEY)
    return (
        filters.select("shard", "filter", *[F.lit(0).cast("bigint").alias(k) for k in _KEY])
        .unionByName(rows)
        .repartition("shard")
        .sortWithinPartitions("shard", F.col("filter").isNull())
    )


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes | None, pa.RecordBatch]]:
    """Cut batches where the shard changes or a filter stands: shard, filter if any, rows."""
    for batch in batches:
        shard = batch.column("shard").to_numpy()
        has_filter = batch.column("filter").is_valid().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(shard) != 0) | has_filter[1:] | has_filter[:-1]) + 1
        for low, high in zip([0, *cuts], [*cuts, len(shard)]):
            if high > low:
                yield int(shard[low]), batch.column("filter")[int(low)].as_py(), batch.slice(low, high - low)


def _keys(rows: pa.RecordBatch) -> np.ndarray:
    """One number for each 128-bit key."""
    return rows.column("key_a").to_numpy().view(np.uint64) ^ rows.column("key_b").to_numpy().view(np.uint64)


def _update_filters(filters: DataFrame, changes: DataFrame, add: bool) -> DataFrame:
    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([current], pa.int32()), pa.array([held.to_bytes()], pa.binary())], ["shard", "filter"]
            )

        current, held = None, CuckooFilter()
        for shard, stored, rows in _by_shard(batches):
            if shard != current:
                if current is not None:
                    yield done()
                current, held = shard, CuckooFilter()
            if stored is not None:
                held = CuckooFilter.from_bytes(stored)
            elif add:
                held.add(_keys(rows))
            else:
                held.remove(_keys(rows))
        if current is not None:
            yield done()

    return checkpointed(_beside_filters(filters, changes).mapInArrow(update, "shard int, filter binary"))


def _maybe_repeated(filters: DataFrame, keys: DataFrame) -> DataFrame:
    """The keys that the filters hold, and a few more."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, CuckooFilter()
        for shard, stored, rows in _by_shard(batches):
            if shard != current:
                current, held = shard, CuckooFilter()
            if stored is not None:
                held = CuckooFilter.from_bytes(stored)
            else:
                yield rows.select(_KEY).filter(pa.array(held.contains(_keys(rows))))

    return _beside_filters(filters, keys).mapInArrow(probe, "key_a bigint, key_b bigint")


def displaced_lines(index: LineIndex) -> DataFrame:
    """``doc_id, displaced``: keys of the lines that a document with a smaller id holds too."""
    keys = _maybe_repeated(index.filters, index.references.select(*_KEY).distinct())
    references = index.references.join(keys, _KEY, "left_semi")
    owners = references.groupBy(*_KEY).agg(F.min("doc_id").alias("owner"))
    return (
        references.join(owners, _KEY)
        .filter(F.col("doc_id") != F.col("owner"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct(*_KEY)).alias("displaced"))
    )


def drop_displaced_lines(
    documents: DataFrame, index: LineIndex, min_chars: int = MIN_KEY_CHARS, carry: Sequence[str] = ()
) -> DataFrame:
    """``doc_id, n_lines, n_dropped, text``: each document without its displaced lines.

    ``n_lines`` counts lines before any is dropped.  A null or empty text is one
    empty line.  One row is returned for each row of ``documents``; rows sharing
    a doc_id are one document, which never displaces its own lines, and rows
    with a null doc_id keep all lines and displace none.  Other columns are
    ignored, but for those in ``carry``, which are returned as one struct.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in carry]) if carry else F.lit(True)
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"), others.alias("carried"))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = Lines(batch.column("text"), min_chars)
            kept = batch.column("text").fill_null("").to_pylist()
            dropped = np.zeros(batch.num_rows, dtype=np.int64)
            of = np.searchsorted(lines.text[lines.keyed], np.arange(batch.num_rows + 1))
            at = np.append(0, np.cumsum(lines.counts))
            for i in np.flatnonzero(batch.column("displaced").is_valid().to_numpy(zero_copy_only=False)):
                out = {(x["key_a"], x["key_b"]) for x in batch.column("displaced")[int(i)].as_py()}
                mine = slice(of[i], of[i + 1])
                keys = zip(lines.key_a[mine].tolist(), lines.key_b[mine].tolist())
                gone = set(lines.keyed[mine][[k in out for k in keys]].tolist())
                dropped[i] = len(gone)
                stay = [j for j in range(at[i], at[i + 1]) if j not in gone]
                kept[i] = b"\n".join(lines.data[lines.start[j] : lines.end[j]].tobytes() for j in stay).decode()
            counts = [pa.array(lines.counts), pa.array(dropped)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array(kept, pa.string()), batch.column("carried")],
                ["doc_id", "n_lines", "n_dropped", "text", "carried"],
            )

    counts = [StructField("n_lines", LongType()), StructField("n_dropped", LongType())]
    schema = StructType([texts.schema["doc_id"], *counts, texts.schema["text"], texts.schema["carried"]])
    cleaned = texts.join(displaced_lines(index), "doc_id", "left").mapInArrow(drop, schema)
    return cleaned if carry else cleaned.drop("carried")


def index_documents(documents: DataFrame, min_chars: int = MIN_KEY_CHARS) -> LineIndex:
    """A new index of the documents' lines."""
    start = empty_index(documents.sparkSession, dict(documents.dtypes)["doc_id"])
    return add_documents(start, documents, min_chars)


def deduplicate_lines(documents: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Drop repeated lines within one set of documents; see ``drop_displaced_lines``."""
    return drop_displaced_lines(documents, index_documents(documents, min_chars), min_chars)


def with_lines_deduplicated(documents: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """The documents, all columns kept, with texts that lack their displaced lines."""
    others = [c for c in documents.columns if c not in ("doc_id", "text")]
    cleaned = drop_displaced_lines(documents, index_documents(documents, min_chars), min_chars, carry=others or ["doc_id"])
    return cleaned.select(*[c if c in ("doc_id", "text") else F.col(f"carried.`{c}`").alias(c) for c in documents.columns])
