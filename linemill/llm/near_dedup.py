"""Find near-duplicate documents with a forest of sorted MinHash signatures.

Every tree of the forest sorts all signatures in another order of their values.
Documents that agree on the longest prefix stand side by side there: where many
share their first values, later ones decide, so each region is as deep as it needs.
Neighbours with a common prefix are the candidates, and a group of any size yields
only as many of them as it has members.  Groups found this way are then compared
with others in their regions.  Candidates are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm.wordhash import FOLDED, Words, find_words, mix, slices
from linemill.operators.graph import connected_components
from linemill.session import checkpointed

#: Documents are linked when they share this much of the union of their shingles.
PERCENT = 80
#: With 24 trees of depth 4, a pair at 0.8 shares no prefix about 3 times in a million.
TREES = 24
DEPTH = 4
#: Most shingles that are told to every task because so many sets hold them.
MOST_FREQUENT = 100_000
#: Most ids of documents with neighbours that are sent to every task; with more, texts are shuffled.
IDS_BROADCAST_LIMIT = 1_000_000

_SEEDS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """The distinct hashes of each text's runs of ``size`` words; a shorter text is one run."""
    hashes, inside = words.windows(size)
    sets = []
    for low, high in zip(words.first[:-1], words.first[1:]):
        if high - low >= size:
            sets.append(np.unique(hashes[low : high - size + 1]))
        elif high > low:  # told apart from a run of ``size`` words by its length
            whole = np.array([high - low], dtype=np.uint64)
            for word in words.hash[low:high]:
                whole = mix(whole ^ word)
            sets.append(whole)
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row for each non-empty set: the least of its hashes under every seed."""
    sizes = np.array([len(s) for s in sets])
    values, at = np.concatenate(sets), np.append(0, np.cumsum(sizes))[:-1]
    return np.column_stack([np.minimum.reduceat(values * seed, at) for seed in _SEEDS])


def _orders(signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each tree, the signature's first values there as one number, and the next ones."""
    heads = np.empty((len(signatures), TREES), dtype=np.uint64)
    tails = np.empty((len(signatures), TREES), dtype=np.uint64)
    marks = mix(signatures) >> np.uint64(48)
    for tree in range(TREES):
        head = np.full(len(signatures), tree, dtype=np.uint64)
        tail = np.zeros(len(signatures), dtype=np.uint64)
        for k in range(DEPTH):
            head = mix(head ^ signatures[:, tree * DEPTH + k])
            tail = (tail << np.uint64(16)) | marks[:, (tree * DEPTH + DEPTH + k * 5) % len(_SEEDS)]
        heads[:, tree], tails[:, tree] = head, tail
    return heads.view(np.int64), tails.view(np.int64)


def sketches(texts: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, heads, tails``: identity of each shingle set and its place in the trees."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(find_words(batch.column("text"), FOLDED), size)
            count = np.array([len(s) for s in sets], dtype=np.int64)
            some = np.flatnonzero(count)
            lists = [pa.nulls(len(sets), pa.list_(pa.int64()))] * 2
            if len(some):
                offsets = pa.array(np.append(0, np.cumsum(count > 0)) * TREES, pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, x.reshape(-1)) for x in _orders(_signatures([sets[i] for i in some]))]
            sums = [pa.array(np.array([f(s) for s in sets], dtype=np.uint64).view(np.int64)) for f in (np.sum, _mixed_sum)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(count), *sums, *lists],
                ["doc_id", "n_shingles", "set_a", "set_b", "heads", "tails"],
            )

    kinds = "n_shingles bigint, set_a bigint, set_b bigint, heads array<bigint>, tails array<bigint>"
    return texts.mapInArrow(sketch, f"doc_id {dict(texts.dtypes)['doc_id']}, {kinds}")


def _mixed_sum(values: np.ndarray) -> np.uint64:
    return mix(values + np.uint64(1)).sum(dtype=np.uint64)


def neighbours(distinct_sets: DataFrame) -> DataFrame:
    """``head, a, n_a, b, n_b``: sets side by side in a tree's order that have its first values in common.

    All trees are sorted at once and dealt out in ranges, so a region of any size
    takes as many tasks as it needs.  Where a range ends inside a region, its last
    set is paired with the first of the next range.
    """
    placed = distinct_sets.select("doc_id", "n_shingles", F.inline(F.arrays_zip("heads", "tails")))
    order = ["heads", "tails", "doc_id"]
    in_order = placed.select(*order, "n_shingles").repartitionByRange(*order).sortWithinPartitions(*order)
    doc_id = dict(distinct_sets.dtypes)["doc_id"]
    kinds = f"part int, head bigint, a {doc_id}, n_a bigint, next_head bigint, b {doc_id}, n_b bigint"
    found = checkpointed(in_order.mapInArrow(_side_by_side, kinds))
    # One row for either end of each range.
    ends = found.filter("head is null or next_head is null")
    before = lambda column: F.lag(column).over(Window.orderBy("part", F.col("head").isNotNull()))
    across = ends.select(before("head").alias("head"), before("a").alias("a"), before("n_a").alias("n_a"), "next_head", "b", "n_b")
    inside = found.filter("head is not null").drop("part")
    return inside.unionByName(across).filter("head = next_head").drop("next_head")


def _side_by_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with the next one if they share their first values, and either end of the task's rows alone."""
    names = ["part", "head", "a", "n_a", "next_head", "b", "n_b"]
    part, last = TaskContext.get().partitionId(), None
    for batch in batches:
        if not batch.num_rows:
            continue
        here = [batch.column(c) for c in ("heads", "doc_id", "n_shingles")]
        before = [pa.concat_arrays([pa.nulls(1, c.type) if last is None else last[i], c[:-1]]) for i, c in enumerate(here)]
        same = pc.fill_null(pc.equal(before[0], here[0]), last is None)
        rows = [c.filter(same) for c in before + here]
        yield pa.RecordBatch.from_arrays([pa.array([part] * len(rows[0]), pa.int32()), *rows], names)
        last = [c[-1:] for c in here]
    if last is not None:
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *last, *(pa.nulls(1, c.type) for c in last)], names)


def sets_near_other_groups(side_by_side: DataFrame, groups: DataFrame) -> DataFrame:
    """``doc_id, group``: the sets that share a tree's first values with a set of another group."""
    ends = F.array(F.struct(F.col("a").alias("doc_id")), F.struct(F.col("b").alias("doc_id")))
    members = side_by_side.select("head", F.inline(ends)).join(groups, "doc_id", "left")
    members = members.select("head", "doc_id", F.coalesce("component", "doc_id").alias("group"))
    mixed = members.groupBy("head").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low != high")
    return members.join(mixed.select("head"), "head").select("doc_id", "group").distinct()


def rare_shingles(sets: DataFrame) -> DataFrame:
    """``shingle, place, doc_id, n, group``: for each set the shingles one of which any link to it must share.

    ``place`` counts a set's shingles from the rarest on.  Two sets linked at
    ``PERCENT`` can differ in few shingles, so they have one in common among the
    first ones of each.
    """
    each = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    held = checkpointed(each.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1"))
    # At most MOST_FREQUENT shingles can be this frequent; they would each be one task's work.
    total = held.agg(F.sum("holders")).first()[0] or 0
    frequent = F.broadcast(held.filter(F.col("holders") > total / MOST_FREQUENT))
    others = each.join(frequent, "shingle", "left_anti").join(held, "shingle")
    counted = others.unionByName(each.join(frequent, "shingle")).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("shared")
    )
    n = F.size("shingles")
    placed = counted.join(sets, "doc_id").select(
        "doc_id", n.alias("n"), "group", (n - F.size("shared") + 1).alias("own"), F.posexplode("shared").alias("at", "s")
    )
    placed = placed.select(F.col("s.shingle").alias("shingle"), (F.col("own") + F.col("at")).alias("place"), "doc_id", "n", "group")
    return placed.filter(F.col("place") <= F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1)


def pairs_behind_neighbours(sets: DataFrame) -> DataFrame:
    """``a, b``: sets of different groups that may be linked, judging by their rare shingles.

    ``sets`` holds ``doc_id, group, shingles``.  The smaller set of a link must hold
    a common shingle even earlier, and enough shingles must follow the first
    common one in both sets.
    """
    rare = checkpointed(rare_shingles(sets))
    overlap = lambda total: F.ceil(total * PERCENT / (100 + PERCENT))
    small = rare.filter(F.col("place") <= F.col("n") - overlap(2 * F.col("n")) + 1).alias("x")
    x, y = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
    matches = small.join(
        rare.alias("y"),
        (x("shingle") == y("shingle"))
        & (x("group") != y("group"))
        & (F.struct(x("n"), x("doc_id")) < F.struct(y("n"), y("doc_id")))
        & (x("n") * 100 >= y("n") * PERCENT)
        & (F.least(x("n") - x("place"), y("n") - y("place")) + 1 >= overlap(x("n") + y("n"))),
    )
    return matches.select(x("doc_id").alias("a"), y("doc_id").alias("b")).distinct()


def full_sets(texts: DataFrame, size: int) -> DataFrame:
    """``doc_id, shingles``: the hashes of each text's runs of ``size`` words."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            own = shingle_sets(find_words(batch.column("text"), FOLDED), size)
            offsets = pa.array(np.append(0, np.cumsum([len(s) for s in own])), pa.int32())
            values = pa.array(np.concatenate(own).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, values)], ["doc_id", "shingles"]
            )

    return texts.mapInArrow(sets, f"doc_id {dict(texts.dtypes)['doc_id']}, shingles array<bigint>")


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs, of ``a`` and ``b``, whose full sets overlap by enough of their union.

    If ``sets`` has a column ``heads``, the two must also share a tree's first values.
    """
    values = F.struct(*[c for c in ("shingles", "heads") if c in sets.columns])
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), values.alias("left")), "a").join(
        sets.select(F.col("doc_id").alias("b"), values.alias("right")), "b"
    )
    if "heads" in sets.columns:
        both = both.filter(F.arrays_overlap("left.heads", "right.heads"))
    shared = F.size(F.array_intersect("left.shingles", "right.shingles"))
    total = F.size("left.shingles") + F.size("right.shingles")
    sizes = both.select(*pairs.columns, shared.alias("shared"), total.alias("total"))
    return sizes.filter(F.col("shared") * 100 >= PERCENT * (F.col("total") - F.col("shared"))).select(*pairs.columns)


def linked_groups(side_by_side: DataFrame, sets: DataFrame, heads: DataFrame) -> DataFrame:
    """``doc_id, component``: the linked sets, and the smallest id of their group.

    Links between neighbours join most of every group.  A neighbour that is no
    near copy may stand between two that are, so sets of different groups with a
    common prefix are compared as well, if their rare shingles allow a link.
    """
    tried = side_by_side.filter(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * PERCENT)
    tried = tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    groups = checkpointed(_groups_of(confirmed(tried, sets)))
    near = checkpointed(sets_near_other_groups(side_by_side, groups))
    if near.isEmpty():
        return groups
    compared = checkpointed(sets.join(near, "doc_id").join(heads, "doc_id"))
    links = checkpointed(confirmed(pairs_behind_neighbours(compared), compared))
    if links.isEmpty():
        return groups
    return checkpointed(_groups_of(groups.select(F.col("doc_id").alias("a"), F.col("component").alias("b")).unionByName(links)))


def _groups_of(links: DataFrame) -> DataFrame:
    return connected_components(links.select(F.col("a").alias("person"), F.col("b").alias("friend"))).withColumnRenamed(
        "person", "doc_id"
    )


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id``: documents linked by similar wording, directly or through others.

    Two documents are linked if their sets of runs of ``shingle_words`` words,
    A-Z in lower case, share 80% or more of their union.
    ``component_id`` is the smallest doc_id in a document's group.  A shorter
    text is one run; a null or empty one has none and stands alone.  One row is
    returned for each row of ``documents``; rows that share a doc_id should hold
    the same text, and rows with a null doc_id stand alone, with a null
    component.  Other columns are ignored.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    sketched = checkpointed(sketches(texts, shingle_words))
    # Equal sets are one group whatever their number: only the first of each is compared.
    first = F.min_by(F.struct("n_shingles", "heads", "tails"), "doc_id")
    equal = sketched.filter("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
    classes = checkpointed(equal.agg(F.min("doc_id").alias("doc_id"), first.alias("s")).select("set_a", "set_b", "doc_id", "s.*"))
    side_by_side = checkpointed(neighbours(classes))
    near = checkpointed(side_by_side.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    few = F.broadcast(near) if near.count() <= IDS_BROADCAST_LIMIT else near
    sets = checkpointed(full_sets(texts.join(few, "doc_id", "left_semi"), shingle_words).dropDuplicates(["doc_id"]))
    groups = linked_groups(side_by_side, sets, classes.select("doc_id", "heads"))
    labels = classes.join(groups, "doc_id", "left").select(
        "set_a", "set_b", F.coalesce("component", "doc_id").alias("component")
    )
    in_class = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component"))
    return sketched.select("doc_id", "n_shingles", "set_a", "set_b").join(labels, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce(in_class, "doc_id").alias("component_id")
    )


def first_of_each_group(documents: DataFrame, shingle_words: int = 5) -> DataFrame:
    """The documents, all columns kept, without those that nearly repeat one with a smaller id."""
    groups = near_duplicate_groups(documents, shingle_words)
    return documents.join(groups.filter("component_id != doc_id").select("doc_id"), "doc_id", "left_anti")
