"""Preference pairs as training text: one prompt, two completions and their loss masks.

The turns with which both conversations begin are the prompt and are rendered
once.  What follows in each is a completion; its mask lists the character
ranges that count towards the loss, the assistant's words and end marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("user")), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))


def render(turns: Column) -> Column:
    """Turns as one text: a start mark and role, the words, an end mark."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _body(t), F.lit("\n"))), "")


def loss_mask(turns: Column) -> Column:
    """Ranges {start, stop} of the rendered text that the assistant wrote, from 0."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.char_length(_header(turn))
        stop = begin + F.char_length(_body(turn))
        own = F.array(F.struct(begin.alias("start"), stop.alias("stop")))
        return F.struct((stop + 1).alias("at"),
                        F.when(turn["role"] == "assistant", F.concat(state["spans"], own)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def common_turns(chosen: Column, rejected: Column) -> Column:
    """Number of turns, role and text, with which both conversations begin."""
    pairs = F.zip_with(chosen, rejected, lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])
                       & a.isNotNull() & b.isNotNull())
    differs = F.array_position(pairs, False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(pairs)).cast("int")


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Add prompt, prompt_turns, and a completion and mask for each side.

    ``chosen`` and ``rejected`` are arrays of {role, text}.  A null array is an
    empty conversation, a null text is empty and a null role is the user's.  If
    one conversation begins with all of the other, the shorter one's completion
    is empty; equal conversations have two empty completions.
    """
    new = ["prompt_turns", "prompt", "chosen_completion", "chosen_mask", "rejected_completion", "rejected_mask"]
    if set(new) & set(pairs.columns):
        raise ValueError(f"columns exist already: {sorted(set(new) & set(pairs.columns))}")
    kind = "array<struct<role:string,text:string>>"
    good, bad = (F.coalesce(F.col(c), F.array()).cast(kind) for c in (chosen, rejected))
    counted = pairs.withColumn("prompt_turns", common_turns(good, bad))
    n = F.col("prompt_turns")
    rest = [F.slice(side, n + 1, F.greatest(F.size(side) - n, F.lit(0))) for side in (good, bad)]
    return counted.select(*pairs.columns, n, render(F.slice(good, 1, n)).alias("prompt"),
                          render(rest[0]).alias("chosen_completion"), loss_mask(rest[0]).alias("chosen_mask"),
                          render(rest[1]).alias("rejected_completion"), loss_mask(rest[1]).alias("rejected_mask"))
