"""Chat text for training: one string per conversation, with the characters that the loss counts.

Every turn is marked by its role, as in ``<|im_start|>user<|im_sep|>Hi<|im_end|>``. Adjacent turns of one role
share a block and are parted by ``<|im_sep|>``. Control strings inside roles and texts get a backslash after
their first character (``<s>`` becomes ``<\\s>``, and ``<\\s>`` becomes ``<\\\\s>``), so nothing a user types acts
as a mark, and ``turns_of`` gives back every turn as it was.

Everything is a Spark expression; a conversation is one row, so it has to fit into a task's memory.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that tokenizers read as control tokens: this template's own, then those of other common templates.
CONTROL = (START, NEXT, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

# Each control string opens with < or [ and has neither further on, so two matches never overlap.
_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL)


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` undoes it."""
    return F.regexp_replace(text, F.lit(rf"([<\[])(\\*)({_TAILS})"), F.lit(r"$1\\$2$3"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(rf"([<\[])\\(\\*)({_TAILS})"), F.lit("$1$2$3"))


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): conv_id, formatted and loss.

    ``loss`` lists the characters of ``formatted`` to learn from, one span
    (start, counted from 0, and length) per text of the role ``learn``.

    Turns go by ``turn``, nulls first, then by role and text; repeated rows
    stay. A null role or text counts as empty. Rows with a null conv_id form
    one conversation, further columns are ignored, and an empty table gives
    no rows.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def piece(turn: Column, at: Column) -> Column:
        """A turn's text and what stands between it and the text before."""
        before = F.get("turns", at - 1)["role"]
        opened = F.concat(F.lit(START), escape(turn["role"]), F.lit(NEXT))
        mark = F.when(before.isNull(), opened).when(before == turn["role"], NEXT).otherwise(F.concat(F.lit(END), opened))
        return F.struct(mark.alias("mark"), turn["text"].alias("text"), (turn["role"] == learn).alias("learn"))

    def measure(seen: Column, piece: Column) -> Column:
        """Length so far and the spans to learn from."""
        start, length = seen["length"] + F.char_length(piece["mark"]), F.char_length(piece["text"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length).alias("length"), F.when(piece["learn"], F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    none = F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    pieces = whole.select("conv_id", F.transform("turns", piece).alias("pieces"))
    joined = F.array_join(F.transform("pieces", lambda p: F.concat(p["mark"], p["text"])), "")
    return pieces.select("conv_id", F.concat(joined, F.lit(END)).alias("formatted"), F.aggregate("pieces", none, measure)["spans"].alias("loss"))


def turns_of(formatted: Column) -> Column:
    """The turns (role and text) of a formatted conversation."""
    blocks = F.filter(F.split(formatted, re.escape(END)), lambda block: block != "")
    parts = F.transform(blocks, lambda block: F.split(F.substring(block, F.lit(len(START) + 1), F.char_length(block)), re.escape(NEXT)))
    return F.flatten(F.transform(parts, lambda p: F.transform(
        F.slice(p, F.lit(2), F.size(p) - 1), lambda text: F.struct(unescape(p[0]).alias("role"), unescape(text).alias("text")))))


def learned_text(formatted: Column, loss: Column) -> Column:
    """What the loss counts, as the texts were before formatting, end to end."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")
