"""Chat transcripts as training text, with Spark expressions alone.

Turns are sorted, neighbours of one role share a block, and the text carries
marks that no turn can forge: ``&``, ``<`` and ``>`` inside roles and texts are
written as entities, so the marks below occur only where the template puts
them, and reading back gives every turn exactly.

    <|role:user|>first text<|next|>second text of the same role<|end|>
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, SHUT, NEXT, END = "<|role:", "|>", "<|next|>", "<|end|>"
ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escaped(text: Column) -> Column:
    for plain, entity in ENTITIES:
        text = F.replace(text, F.lit(plain), F.lit(entity))
    return text


def unescaped(text: Column) -> Column:
    for plain, entity in reversed(ENTITIES):
        text = F.replace(text, F.lit(entity), F.lit(plain))
    return text


def formatted_chats(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, segments) from rows (conv_id, turn, role, text).

    segments are the pieces of ``formatted`` in order, each with a flag
    ``learn``: the loss mask covers the texts of ``learn_role`` and nothing
    else.  Turns go by number, null first; equal numbers by role and text, and
    repeated rows are repeated turns.  A null role or text is an empty one.
    Rows without conv_id form one conversation.
    """
    empty = lambda c: F.coalesce(c, F.lit("")).alias(c)
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", empty("role"), empty("text"))))
    chats = turns.groupBy("conv_id").agg(sorted_turns.alias("turns"))
    # Each turn beside the role before it; a new role closes the block and opens another.
    before = F.concat(F.array(F.lit(None).cast("string")), F.slice(F.col("turns.role"), 1, F.size("turns") - 1))
    paired = chats.select("conv_id", F.arrays_zip(F.col("turns.role").alias("role"), F.col("turns.text").alias("text"), before.alias("before")).alias("turns"))

    def pieces(t: Column) -> Column:
        head = F.concat(F.when(t["before"].isNull(), "").otherwise(END), F.lit(OPEN), escaped(t["role"]), F.lit(SHUT))
        mark = F.when(t["before"].eqNullSafe(t["role"]), NEXT).otherwise(head)
        return F.array(F.struct(mark.alias("text"), F.lit(False).alias("learn")),
                       F.struct(escaped(t["text"]).alias("text"), (t["role"] == learn_role).alias("learn")))

    end = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("learn")))
    segments = paired.select("conv_id", F.concat(F.flatten(F.transform("turns", pieces)), end).alias("segments"))
    return segments.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def parsed_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    blocks = F.split(formatted, r"<\|end\|>")

    def turns(block: Column) -> Column:
        body = F.split(block, r"\|>", 2)
        role = unescaped(F.substring(body[0], len(OPEN) + 1, 1 << 30))
        return F.transform(F.split(body[1], r"<\|next\|>"), lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))


def chat_digest(chats: DataFrame) -> DataFrame:
    """Per formatted conversation, counts and digests of what can be read back:
    all turns, and the text that the loss mask covers."""
    read = chats.select("conv_id", "formatted", parsed_turns(F.col("formatted")).alias("turns"),
                        F.array_join(F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: unescaped(s["text"])), "").alias("learnt"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
