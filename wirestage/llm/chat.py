"""Formatting conversations as training text with a loss mask.

The turns of a conversation are collected as structs and sorted; adjacent
turns of one role become one block, and blocks are concatenated.  All of it
is Spark expressions.  The template is::

    <|turn|>ROLE<|text|>FIRST TEXT<|next|>SECOND TEXT<|end|>

``<|next|>`` parts the texts of merged turns.  Roles and texts have ``&``
and ``<`` replaced, so no control string of this or another template that
starts with ``<`` can occur in them, and the turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` with ``formatted`` and its ``segments``.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  ``segments`` holds
    the pieces of ``formatted`` in order, each with ``loss``: true for what a
    model learns to write, the texts of ``learned_role``.  Null roles and
    texts count as empty; rows of one turn number are ordered by role and
    text; repeated rows stay.  Rows with a null ``conv_id`` form one
    conversation.  A conversation is one string, so its whole text must fit
    in a task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # A block starts where the role changes and ends before the next start.
    starts = F.expr("filter(sequence(0, size(turns) - 1), i -> i = 0 OR turns[i].role != turns[greatest(i - 1, 0)].role)")
    blocks = F.expr(
        """transform(starts, (s, k) -> struct(
            turns[s].role AS role,
            slice(turns.text, s + 1, coalesce(get(starts, k + 1), size(turns)) - s) AS texts))"""
    )

    def segments(block: Column) -> Column:
        learned = block["role"] == learned_role
        texts = F.transform(
            block["texts"],
            lambda text, i: F.array(
                F.struct(F.when(i == 0, "").otherwise(NEXT).alias("text"), F.lit(False).alias("loss")),
                F.struct(escape(text).alias("text"), learned.alias("loss")),
            ),
        )
        head = F.struct(F.concat(F.lit(TURN), escape(block["role"]), F.lit(TEXT)).alias("text"), F.lit(False).alias("loss"))
        tail = F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss"))
        return F.concat(F.array(head), F.flatten(texts), F.array(tail))

    return (
        sorted_turns.withColumn("starts", starts)
        .withColumn("segments", F.flatten(F.transform(blocks, segments)))
        .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""

    def block_turns(block: Column) -> Column:
        role = F.substring_index(block, TEXT, 1)
        texts = F.substring_index(F.substring_index(block, TEXT, -1), END, 1)
        return F.transform(
            F.split(texts, r"<\|next\|>", -1), lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text"))
        )

    blocks = F.split(formatted, r"<\|turn\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), block_turns))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what the formatted text holds.

    Number and digest of the turns and the amount and digest of learned text
    are read back from the output, so they show whether it kept everything.
    """
    learned = unescape(F.array_join(F.filter("segments", lambda s: s["loss"])["text"], ""))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        format_conversations(conversations)
        .withColumn("turns", read_turns(F.col("formatted")))
        .withColumn("learned", learned)
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
