"""Exact nearest vectors by inner product, found by best-first search in M-trees.

Vectors that are close to each other are stored together: first in pages, each a
node with a pivot, the radius around it that covers all its vectors and the
distance to the pivot of its parent, and these in trees of bounded size, one after
the other in a task.  A query starts in the tree it lies in.  The scores found
there tell which other trees can hold a better vector, and only those are searched.
Inside a tree, stored distances and the triangle inequality rule out pages and
vectors before anything is computed for them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.operators.ordering import top_k_per_group
from linemill.session import checkpointed

#: Vectors of a page, and the fewest and most of a tree.
PAGE = 256
SMALLEST_TREE, LARGEST_TREE = 1024, 131_072
#: Most trees; the pivot and radius of each is known to every task.  Trees grow beyond that.
MOST_TREES = 4096
#: Vectors that all others are sorted by before they are cut into trees.
LANDMARKS = 256
#: Queries that one task compares with a tree.
QUERIES_PER_TASK = 65_536
_BATCH = 1024

_ROW = "tree bigint, page int, block int, id bigint, ids array<bigint>, scores array<bigint>, vectors array<bigint>"


def _matrix(lists: pa.Array) -> np.ndarray:
    """One row for each list; shorter ones are filled up with zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    width = min(a.shape[1], b.shape[1])
    return a[:, :width] @ b[:, :width].T


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * _product(a, b)
    return np.sqrt(np.maximum(square, 0))


def _most(query_square, vector_square, apart) -> np.ndarray:
    """The highest whole score of vectors of a squared length that are at least ``apart`` from a query."""
    score = (query_square + vector_square - np.maximum(apart, 0) ** 2) / 2
    return np.floor(score + 1e-6 + 1e-9 * np.abs(query_square + vector_square))


@dataclass
class Best:
    """The k best vectors of each query so far: highest score first, then smallest id."""

    scores: np.ndarray
    ids: np.ndarray

    NONE = np.iinfo(np.int64).min

    @classmethod
    def none(cls, queries: int, k: int) -> Best:
        return cls(np.full((queries, k), cls.NONE), np.full((queries, k), np.iinfo(np.int64).max))

    def beaten_by(self, rows, score: np.ndarray, vec_id: np.ndarray) -> np.ndarray:
        """Whether a score with that id would be among the best of the queries ``rows``."""
        last, last_id = self.scores[rows, -1], self.ids[rows, -1]
        if np.ndim(score) == 2:
            last, last_id = last[:, None], last_id[:, None]
        return (score > last) | ((score == last) & (vec_id < last_id))

    def add(self, rows: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        better = self.beaten_by(rows, score, ids)
        some = better.any(axis=1)
        rows, score, better = rows[some], score[some], better[some]
        scores = np.concatenate([self.scores[rows], np.where(better, score, self.NONE)], axis=1)
        all_ids = np.concatenate([self.ids[rows], np.where(better, ids, np.iinfo(np.int64).max)], axis=1)
        first = np.lexsort((all_ids, -np.maximum(scores, self.NONE + 1)), axis=1)[:, : self.scores.shape[1]]
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, first, 1), np.take_along_axis(all_ids, first, 1)


class Tree:
    """Pages of vectors, in memory."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.square = (vectors * vectors).sum(axis=1)
        self.starts = np.arange(0, len(ids), PAGE)
        self.ends = np.append(self.starts[1:], len(ids))
        self.pivots = np.empty((len(self.starts), vectors.shape[1]))
        self.away = np.empty(len(ids))  # of each vector from its page's pivot
        for p, (a, b) in enumerate(zip(self.starts, self.ends)):
            middle = vectors[a:b].mean(axis=0, keepdims=True)
            self.pivots[p] = vectors[a + np.argmin(_distance(middle, vectors[a:b])[0])]
            self.away[a:b] = _distance(self.pivots[p : p + 1], vectors[a:b])[0]
        self.radius = np.maximum.reduceat(self.away, self.starts)
        self.longest = np.maximum.reduceat(self.square, self.starts)
        self.first_id = np.minimum.reduceat(ids, self.starts)
        self.root = self.pivots[:1]
        self.from_root = _distance(self.root, self.pivots)[0]

    def summary(self) -> tuple[np.ndarray, float, float, int]:
        """Pivot, covering radius, greatest squared length and smallest id of the whole tree."""
        return self.root[0], float((self.from_root + self.radius).max()), float(self.longest.max()), int(self.first_id.min())

    def search(self, own: np.ndarray, queries: np.ndarray, best: Best) -> None:
        """Improve ``best`` by this tree's vectors, for each query by the most promising page first."""
        square = (queries * queries).sum(axis=1)
        apart = np.abs(_distance(queries, self.root) - self.from_root) - self.radius
        promise = _most(square[:, None], self.longest, apart)
        order = np.argsort(-promise, axis=1, kind="stable")
        waiting = np.arange(len(queries))
        for turn in range(len(self.starts)):
            pages = order[waiting, turn]
            score = promise[waiting, pages]
            waiting = waiting[score >= best.scores[waiting, -1]]  # later pages promise no more
            if not len(waiting):
                break
            pages = order[waiting, turn]
            useful = best.beaten_by(waiting, promise[waiting, pages], self.first_id[pages])
            for page in np.unique(pages[useful]):
                self._search_page(page, waiting[useful & (pages == page)], own, queries, square, best)

    def _search_page(self, page: int, rows: np.ndarray, own: np.ndarray, queries: np.ndarray, square: np.ndarray, best: Best) -> None:
        here = slice(self.starts[page], self.ends[page])
        far = _distance(queries[rows], self.pivots[page : page + 1])[:, 0]
        near = best.beaten_by(rows, _most(square[rows], self.longest[page], far - self.radius[page]), self.first_id[page])
        rows, far = rows[near], far[near]
        if not len(rows):
            return
        most = _most(square[rows, None], self.square[here], np.abs(far[:, None] - self.away[here]))
        vectors = np.flatnonzero(best.beaten_by(rows, most, self.ids[here]).any(axis=0)) + here.start
        score = _product(queries[rows], self.vectors[vectors]).astype(np.int64)
        best.add(rows, np.where(own[rows, None] == self.ids[vectors], Best.NONE, score), self.ids[vectors])


def _lists(rows: np.ndarray, kind: pa.DataType, used: np.ndarray | None = None) -> pa.Array:
    """A list column from the rows of a matrix, of which only the ``used`` entries are kept."""
    sizes = np.full(len(rows), rows.shape[1]) if used is None else used.sum(axis=1)
    values = rows.reshape(-1) if used is None else rows[used]
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values).cast(kind))


def _rows(tree: int, page: int, ids: np.ndarray, vectors: np.ndarray, best: Best | None = None) -> pa.RecordBatch:
    n = len(ids)
    none = pa.nulls(n, pa.list_(pa.int64()))
    used = best.scores > Best.NONE if best else None
    found = [_lists(best.ids, pa.int64(), used), _lists(best.scores, pa.int64(), used)] if best else [none, none]
    constant = [pa.array(np.full(n, v), kind) for v, kind in ((tree, pa.int64()), (page, pa.int32()), (0, pa.int32()))]
    columns = [*constant, pa.array(ids, pa.int64()), *found, _lists(vectors.astype(np.int64), pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["tree", "page", "block", "id", "ids", "scores", "vectors"])


def _planted(sorted_vectors: DataFrame, size: int, k: int) -> DataFrame:
    """All vectors with their tree (page 0), and each query with what its own tree holds for it (page 1)."""

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = TaskContext.get().partitionId() << 32
        for table in _tables_of(batches, size):
            ids, vectors = table.column("vec_id").to_numpy(), _matrix(table.column("vector").combine_chunks())
            planted, asks = Tree(ids, vectors), np.flatnonzero(table.column("asks").to_numpy())
            for at in range(0, len(ids), _BATCH):
                yield _rows(tree, 0, ids[at : at + _BATCH], vectors[at : at + _BATCH])
            for at in range(0, len(asks), _BATCH):
                some = asks[at : at + _BATCH]
                best = Best.none(len(some), k)
                planted.search(ids[some], vectors[some], best)
                yield _rows(tree, 1, ids[some], vectors[some], best)
            pivot, radius, longest, first_id = planted.summary()
            summary = Best(np.array([[np.ceil(radius) + 1, np.ceil(longest)]], dtype=np.int64), np.array([[first_id, first_id]]))
            yield _rows(tree, 2, np.array([tree]), pivot[None], summary)
            tree += 1

    return sorted_vectors.mapInArrow(plant, _ROW)


def _tables_of(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of a task in tables of at most ``size`` rows."""
    held, rows = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, size - rows)
            held.append(part)
            rows, batch = rows + part.num_rows, batch.slice(part.num_rows)
            if rows == size:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _visits(queries: DataFrame, trees: list, k: int) -> DataFrame:
    """Each query once for every other tree that may hold one of its k best vectors."""
    names = np.array([t["tree"] for t in trees], dtype=np.int64)
    width = max(len(t["vectors"]) for t in trees)
    pivots = np.array([list(t["vectors"]) + [0] * (width - len(t["vectors"])) for t in trees], dtype=float)
    radius, longest = np.array([t["scores"] for t in trees], dtype=float).T
    first_id = np.array([t["ids"][0] for t in trees], dtype=np.int64)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH):
                part = batch.slice(at, _BATCH)
                vectors, best = _matrix(part.column("vectors")), _known(part, k)
                most = _most((vectors * vectors).sum(axis=1)[:, None], longest, _distance(vectors, pivots) - radius)
                go = best.beaten_by(np.arange(part.num_rows), most, first_id) & (part.column("tree").to_numpy()[:, None] != names)
                query, tree = np.nonzero(go)
                for low in range(0, len(query), _BATCH):
                    chosen = part.take(pa.array(query[low : low + _BATCH]))
                    yield chosen.set_column(0, "tree", pa.array(names[tree[low : low + _BATCH]]))

    return queries.mapInArrow(visit, _ROW)


def _known(rows: pa.RecordBatch, k: int) -> Best:
    """What was found before for each query."""
    best = Best.none(rows.num_rows, k)
    used = np.arange(k) < np.diff(rows.column("ids").offsets.to_numpy())[:, None]
    best.ids[used], best.scores[used] = rows.column("ids").flatten().to_numpy(), rows.column("scores").flatten().to_numpy()
    return best


def _searched(rows: DataFrame, k: int) -> DataFrame:
    """What the queries of each tree and block find there beyond what they know; a tree's vectors come before its queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, held, tree = None, [], None
        for batch in batches:
            keys = np.column_stack([batch.column(c).to_numpy() for c in ("tree", "block", "page")])
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for low, high in zip(np.append(0, cuts), np.append(cuts, len(keys))):
                part, key = batch.slice(low, high - low), tuple(keys[low, :2])
                if key != of:
                    of, held, tree = key, [], None
                if keys[low, 2] == 0:
                    held.append((part.column("id").to_numpy(), _matrix(part.column("vectors"))))
                    continue
                if tree is None:
                    width = max(m.shape[1] for _, m in held)
                    matrices = [np.pad(m, ((0, 0), (0, width - m.shape[1]))) for _, m in held]
                    tree = Tree(np.concatenate([ids for ids, _ in held]), np.concatenate(matrices))
                for at in range(0, part.num_rows, _BATCH):
                    some = part.slice(at, _BATCH)
                    own, vectors, best = some.column("id").to_numpy(), _matrix(some.column("vectors")), _known(some, k)
                    known = best.ids.copy()
                    tree.search(own, vectors, best)
                    best.scores[(best.ids[:, :, None] == known[:, None, :]).any(axis=2)] = Best.NONE
                    yield _rows(0, 1, own, vectors[:, :0], best)

    return rows.mapInArrow(search, _ROW)


def best_matches(vectors: DataFrame, asks: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` other vectors with the greatest inner product.

    ``vectors`` holds ``vec_id`` and ``vector``, an array of whole numbers; its rows
    that meet ``asks`` are the queries.  Results are exact for scores below 2^53; equal
    scores rank by ``vec_id``, and a query with fewer other vectors gets all of them.  Shorter vectors count as filled up
    with zeros.  Null vectors and ids and vectors with null components are left
    out, and of rows that share an id the smallest vector is taken.
    """
    rows = vectors.select("vec_id", "vector", F.coalesce(asks, F.lit(False)).alias("asks"))
    whole = "vec_id is not null and vector is not null and not exists(vector, x -> x is null)"
    rows = rows.filter(whole).groupBy("vec_id").agg(F.min(F.struct("vector", "asks")).alias("v"))
    rows = checkpointed(rows.select(F.col("vec_id").cast("bigint"), F.col("v.vector").cast("array<bigint>").alias("vector"), "v.asks"))
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    spark = vectors.sparkSession
    size = max(SMALLEST_TREE, min(LARGEST_TREE, -(-total // int(spark.conf.get("spark.sql.shuffle.partitions")))), -(-total // MOST_TREES))
    marks = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(LANDMARKS).select("vector").toArrow().column(0).combine_chunks()
    marks = _matrix(marks)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apart = _distance(_matrix(batch.column("vector")), marks)
                nearest = np.argsort(apart, axis=1, kind="stable")[:, :2].astype(np.int32)
                added = [pa.array(nearest[:, 0]), pa.array(nearest[:, -1])]
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "nearest", "next"])

    order = ["nearest", "next", "vec_id"]
    placed = rows.mapInArrow(near, "vec_id bigint, vector array<bigint>, asks boolean, nearest int, next int")
    in_order = checkpointed(placed).repartitionByRange(max(1, -(-total // size)), *order).sortWithinPartitions(*order)
    planted = checkpointed(_planted(in_order, size, k))
    trees = planted.filter("page = 2").collect()
    own = planted.filter("page = 1")
    found = own
    if len(trees) > 1:
        blocks = -(-asking // QUERIES_PER_TASK)
        visits = _visits(own, trees, k).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))).cast("int"))
        everywhere = planted.filter("page = 0").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(1, blocks) - 1))))
        together = everywhere.select(*visits.columns).unionByName(visits).repartition("tree", "block")
        found = own.unionByName(_searched(together.sortWithinPartitions("tree", "block", "page"), k))
    each = found.select(F.col("id").alias("query_id"), F.inline(F.arrays_zip("ids", "scores")))
    each = each.select("query_id", F.col("ids").alias("vec_id"), F.col("scores").alias("score")).distinct()
    ranked = top_k_per_group(each, ["query_id"], [F.col("score").desc(), F.col("vec_id").asc()], k)
    return ranked.select("query_id", "rank", "vec_id", "score")
