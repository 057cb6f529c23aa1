"""Rebuild conversations from their event logs and format them for training.

A chat service logs what happens to messages, not the messages: text arrives in
pieces, is edited, or is thrown away and generated again.  Folding a message's
events in order gives its final text.  Conversations are then written with
control strings around every turn, and with a mask of the text to learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without control strings, so that ``unescape`` gives it back."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id, position, role, text``: every message as its events leave it.

    ``events`` has ``conv_id, message_id, sequence, kind, role, content``, with any
    sequence that sorts.  ``delta`` adds its content to the text; ``start``,
    ``edit`` and ``regenerate`` replace the text by theirs.  A message's position
    is the sequence of its first event and its role the first one given; null
    contents are empty, and a message without a role has an empty one.
    """
    event = F.struct("sequence", "kind", "role", F.coalesce("content", F.lit("")).alias("content"))
    logs = events.groupBy("conv_id", "message_id").agg(F.sort_array(F.collect_list(event)).alias("log"))
    replaced = F.array_max(F.transform(F.filter("log", lambda e: e["kind"] != "delta"), lambda e: e["sequence"]))
    current = F.filter("log", lambda e: F.col("replaced").isNull() | (e["sequence"] >= F.col("replaced")))
    role = F.get(F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull()), F.lit(0))
    return logs.withColumn("replaced", replaced).select(
        "conv_id",
        F.col("log")[0]["sequence"].alias("position"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.array_join(F.transform(current, lambda e: e["content"]), "").alias("text"),
    )


def format_conversations(messages: DataFrame) -> DataFrame:
    """``conv_id, segments``: each conversation as pieces of text with a mask.

    The pieces' ``text`` joined is the training text; ``learn`` marks those that
    hold the assistant's words.  Control strings inside messages and roles are
    escaped.  Messages at the same position follow one another by role and text.
    """
    parts = F.array(
        F.struct(F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SEPARATOR)).alias("text"), F.lit(False).alias("learn")),
        F.struct(escape(F.col("text")).alias("text"), (F.col("role") == LEARNED_ROLE).alias("learn")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("learn")),
    )
    turns = messages.select("conv_id", F.struct("position", "role", "text", parts.alias("parts")).alias("turn"))
    return turns.groupBy("conv_id").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["parts"])).alias("segments")
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns, ``role`` and ``text``, of a formatted conversation."""
    marked = F.filter(F.split(text, r"<\|im_start\|>"), lambda t: t != "")
    return F.transform(
        marked,
        lambda t: F.struct(
            unescape(F.substring_index(t, SEPARATOR, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(t, SEPARATOR, -1), END, 1)).alias("text"),
        ),
    )


def conversation_digests(events: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: counts and digests of its turns."""
    formatted = format_conversations(final_messages(events)).withColumn("formatted", formatted_text(F.col("segments")))
    read = formatted.select(
        "conv_id", "formatted", learned_text(F.col("segments")).alias("learned"), read_turns(F.col("formatted")).alias("turns")
    )
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(joined, 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
