"""Mix sources into one training stream that meets target weights all along.

The stream is a sequence of slots of equal size.  Slot i belongs to the source
into whose share of the cumulative targets the i-th golden-ratio point falls, so
every stretch of slots holds all sources near their shares.  Each source's
documents, shuffled, are laid end to end and cut into blocks of one slot each;
a source's n-th slot takes its n-th block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.operators.ordering import number_rows
from linemill.session import checkpointed

#: Words in a slot of the mix.
SLOT_WORDS = 4096
#: No document is taken more often.
MAX_REPEATS = 3
WEIGHTS = (1.0, 2.0, 3.0)

_GOLDEN = 0.6180339887498949
_PARTS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target, position``: words to take of each source, and its place among them.

    Sources in code point order, null last, weigh 1, 2, 3, repeating, and share
    the words of all documents.  No target exceeds ``max_repeats`` times its
    source's size; what is over is shared among the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = number_rows(sources, [F.col("source").asc_nulls_last()])
    weight = F.get(F.array(*[F.lit(w) for w in WEIGHTS]), ((F.col("position") - 1) % len(WEIGHTS)).cast("int"))
    numbered = checkpointed(
        numbered.select(
            "source", "position", "source_size", weight.alias("weight"), (F.col("source_size") * max_repeats).alias("most")
        )
    )
    # Words for each unit of weight: it rises as sources reach their limits.
    rate = 0.0
    while True:
        full = F.col("most") <= F.col("weight") * rate
        left, weights = numbered.agg(
            F.sum("source_size") - F.sum(F.when(full, F.col("most")).otherwise(0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))),
        ).first()
        if not weights or left / weights <= rate:
            break
        rate = left / weights
    target = F.least(F.col("most").cast("double"), F.col("weight") * rate)
    return numbered.select("source", "source_size", target.alias("target"), "position")


def shuffled_copies(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``doc_id, source, position, size, copy, start, words``: what the mix takes, and where in its source's stream.

    A source's documents follow one another in an order drawn from their ids,
    again and again until the target is reached; the last one may be cut.
    """
    order = [F.col("draw"), F.col("doc_id"), F.col("size")]
    drawn = sizes.filter("size > 0").withColumn("draw", F.xxhash64("doc_id"))
    drawn = drawn.withColumn("part", F.shiftright("draw", 52))
    before_parts = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = drawn.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    parts = parts.select("source", "part", F.coalesce(F.sum("part_size").over(before_parts), F.lit(0)).alias("part_start"))
    in_part = Window.partitionBy("source", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    drawn = drawn.withColumn("upto", F.sum("size").over(in_part))
    placed = _join(_join(drawn, parts, "source", "part"), targets, "source")
    placed = placed.withColumn("first", F.col("part_start") + F.col("upto") - F.col("size"))
    taken = F.round("target").cast("bigint")
    copies = placed.filter(F.col("first") < taken).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.floor((taken - 1 - F.col("first")) / F.col("source_size"))))
    )
    start = F.col("first") + F.col("copy") * F.col("source_size")
    return copies.select(
        "doc_id", "source", "position", "size", "copy", start.alias("start"), F.least(F.col("size"), taken - start).alias("words")
    )


def slot_schedule(targets: DataFrame, slot_words: int = SLOT_WORDS) -> DataFrame:
    """``source, block, slot``: the slot of each source's blocks, from the golden-ratio sequence."""
    spark = targets.sparkSession
    wide = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    slots = int(total // slot_words) + 1
    # Sources side by side on [0, 1), cut into cells so that points find theirs by an equal key.
    shares = targets.filter("target > 0").select(
        "source", (F.col("target") / (total or 1.0)).alias("share"), (F.sum("target").over(wide) / (total or 1.0)).alias("high")
    )
    shares = shares.withColumn("low", F.col("high") - F.col("share"))
    cells = shares.withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("low") * _PARTS), F.floor(F.col("high") * _PARTS)))
    )
    point = F.col("slot") * F.lit(_GOLDEN)
    points = spark.range(slots).select(F.col("id").alias("slot")).withColumn("point", point - F.floor(point))
    owned = (
        points.withColumn("cell", F.floor(F.col("point") * _PARTS))
        .join(cells, "cell")
        .filter("point >= low and point < high")
        .select("source", "slot", F.floor(F.col("slot") / (1 << 16)).alias("stretch"))
    )
    # The n-th slot of a source: slots in earlier stretches, then those in its own.
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = owned.groupBy("source", "stretch").count()
    stretches = stretches.select("source", "stretch", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("source", "stretch").orderBy("slot"))
    ranked = _join(owned.withColumn("nth", inside), stretches, "source", "stretch")
    return ranked.select("source", (F.col("before") + F.col("nth") - 1).alias("block"), "slot")


def mix(sizes: DataFrame, max_repeats: int = MAX_REPEATS, slot_words: int = SLOT_WORDS) -> DataFrame:
    """``slot, doc_id, source, copy, from_word, words``: the pieces of documents that make up the mix.

    ``sizes`` has ``doc_id, source, size``.  The pieces of a slot hold
    ``slot_words`` words of one source, fewer in a source's last slot; sorted by
    slot they are the training stream.  Words taken of a source are its target,
    rounded.  Documents without words aren't taken.  A null source is a source
    and a null doc_id an id like others.  The same input gives the same mix.
    """
    targets = checkpointed(source_targets(sizes, max_repeats))
    sources = targets.count()
    copies = shuffled_copies(sizes, targets)
    last = F.floor((F.col("start") + F.col("words") - 1) / slot_words)
    pieces = copies.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / slot_words), last)))
    low = F.greatest(F.col("start"), F.col("block") * slot_words)
    high = F.least(F.col("start") + F.col("words"), (F.col("block") + 1) * slot_words)
    pieces = pieces.withColumns({"from_word": low - F.col("start"), "words": high - low})
    # The few blocks that a source has beyond its points follow at the end.
    placed = _join(pieces, slot_schedule(targets, slot_words), "source", "block", how="left")
    slot = F.coalesce("slot", F.lit(1 << 48) + F.col("block") * sources + F.col("position"))
    return placed.select(slot.alias("slot"), "doc_id", "source", "copy", "from_word", "words")


def mixed(documents: DataFrame, max_repeats: int = MAX_REPEATS, slot_words: int = SLOT_WORDS) -> DataFrame:
    """The documents that the mix takes, all columns kept, once for each time it takes them.

    ``mix_slot`` is where a copy starts, and ``mix_words`` how many of its words
    belong to the mix: all but for the last document taken of a source.  They
    replace columns of these names.  Rows that share a doc_id are taken together.
    """
    sizes = checkpointed(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    copies = mix(sizes, max_repeats, slot_words).groupBy("doc_id", "copy").agg(
        F.min("slot").alias("mix_slot"), F.sum("words").alias("mix_words")
    )
    taken = copies.select(F.col("doc_id").alias("taken_id"), "mix_slot", "mix_words")
    kept = documents.drop("mix_slot", "mix_words").alias("kept")
    same = F.col("kept.doc_id").eqNullSafe(F.col("taken.taken_id"))
    return kept.join(taken.alias("taken"), same).select("kept.*", "taken.mix_slot", "taken.mix_words")


def _join(left: DataFrame, right: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """Join on equal keys, of which the first, the source, may be null."""
    right = right.withColumnsRenamed({k: f"{k}_" for k in keys})
    on = [F.col(k).eqNullSafe(F.col(f"{k}_")) for k in keys]
    return left.join(right, on, how).drop(*[f"{k}_" for k in keys])
