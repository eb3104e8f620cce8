"""Render logged conversations for training, without the snapshots that longer ones contain.

Chat logs often hold a conversation again after every turn.  A rolling hash over the turns names each
prefix of a conversation; a conversation whose last hash is an inner prefix hash of another one is a
snapshot of it and goes.  Of conversations with the same turns the one with the smallest id stays.
Everything runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def turn_digest(role: Column, text: Column) -> Column:
    """Tells apart NULL and empty values and where the role ends."""
    sized = lambda c: F.concat(F.coalesce(F.length(c), F.lit(-1)).cast("string"), F.lit(":"), F.coalesce(c, F.lit("")))
    return F.md5(F.concat(sized(role), sized(text)))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``hashes`` names its first turn, its first two turns, and so on."""
    one = F.struct("turn", turn_digest(F.col("role"), F.col("text")).alias("digest"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_set(one)).alias("turns"))
    start = F.array().cast("array<string>")
    grow = lambda done, t: F.concat(done, F.array(F.md5(F.concat(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit("")), t["digest"]))))
    return ordered.select("conv_id", F.aggregate("turns", start, grow).alias("hashes"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_copies): conversations that no other one continues, with how many have the same turns."""
    hashed = prefix_hashes(turns)
    whole = hashed.groupBy(F.element_at("hashes", -1).alias("hash")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    inner = hashed.select(F.explode(F.slice("hashes", 1, F.size("hashes") - 1)).alias("hash")).distinct()
    return whole.join(inner, "hash", "left_anti").select("conv_id", "n_copies")


def escaped(text: Column) -> Column:
    """Text in which neither ``<|`` nor ``|>`` occurs: a backslash goes between, also where there are some already."""
    return F.regexp_replace(F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|"), r"\|(\\*)>", r"|\\$1>")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: its turns in order as ``messages`` and rendered as ``text``.

    ``turns`` has conv_id, turn, role and text; other columns are left out.  Turns without a conv_id
    belong to no conversation.  Repeated rows count once; turns of the same number are ordered by
    role and text.  A NULL role is rendered as ``unknown`` and a NULL text as empty.  Turn markers within
    a text or role are escaped, so no text can pose as a turn.
    """
    turns = turns.select("conv_id", "turn", "role", "text").where("conv_id IS NOT NULL")
    message = F.struct("turn", "role", "text")
    kept = turns.join(maximal_conversations(turns), "conv_id")
    conversations = kept.groupBy("conv_id").agg(
        F.first("n_copies").alias("n_copies"), F.array_sort(F.collect_set(message)).alias("messages")
    )
    shown = F.transform(
        "messages",
        lambda m: F.concat(
            F.lit("<|"), escaped(F.coalesce(m["role"], F.lit("unknown"))), F.lit("|>\n"), escaped(F.coalesce(m["text"], F.lit(""))), F.lit("\n<|end|>")
        ),
    )
    return conversations.select(
        "conv_id", "n_copies", F.size("messages").alias("n_turns"), "messages", F.array_join(shown, "\n").alias("text")
    )
