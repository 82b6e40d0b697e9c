"""Preference pairs for training: one shared prompt, two masked completions.

A pair is two conversations that start alike. The turns they share, from the first
until they part, become the prompt and are rendered once; what follows in each becomes
its completion, in which only the assistant's words are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

START, END = "<|im_start|>", "<|im_end|>"


def conversations_of(turns: DataFrame) -> DataFrame:
    """conv_id and its ``turns`` in order, as (role, text), from rows of (conv_id, turn, role, text).

    Repeated rows count once; a null role or text counts as empty.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_set(said)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"),
                                                           t["text"].alias("text"))).alias("turns"))


def _plain(said: Column) -> Column:
    """What was said, or the role it was said in; marks that would end or start a turn are broken up."""
    return F.regexp_replace(said, r"<\|(im_start|im_end)\|>", "<| $1 |>")


def _head(turn: Column) -> Column:
    return F.concat(F.lit(START), _plain(turn["role"]), F.lit("\n"))


def _body(turn: Column) -> Column:
    return _plain(turn["text"])


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t), F.lit(END + "\n"))), "")


def _trained(turns: Column) -> Column:
    """Where the assistant's words and their end marks lie in the rendered turns, in characters."""
    zero = F.lit(0)
    start = F.struct(zero.alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("spans"))

    def step(done: Column, turn: Column) -> Column:
        begin = done["at"] + F.length(_head(turn))
        stop = begin + F.length(_body(turn)) + len(END)
        span = F.array(F.struct(begin.alias("start"), stop.alias("stop")))
        return F.struct((stop + 1).alias("at"), F.when(
            turn["role"] == "assistant", F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))
    return F.aggregate(turns, start, step, lambda done: done["spans"])


def format_preferences(pairs: DataFrame, key: str = "conv_id") -> DataFrame:
    """Prompt and completions of pairs (key, chosen, rejected), both arrays of (role, text).

    Returns the key, n_shared (turns in the prompt), prompt, chosen and rejected (the
    rendered completions) with chosen_mask and rejected_mask, the spans of characters to
    train on. Null conversations count as empty. If one conversation only continues the
    other, the shorter has an empty completion and an empty mask.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    both = pairs.select(key, F.coalesce("chosen", none).alias("_a"), F.coalesce("rejected", none).alias("_b"))
    shortest = F.least(F.size("_a"), F.size("_b"))
    parting = F.filter(F.transform(F.arrays_zip("_a", "_b"), lambda t, i: F.when(
        ~t["_a"].eqNullSafe(t["_b"]), i)), lambda i: i.isNotNull())
    cut = both.withColumn("n_shared", F.coalesce(F.get(parting, F.lit(0)), shortest))

    def rest(side: str) -> Column:
        return F.slice(side, F.col("n_shared") + 1, F.size(side) + 1)
    return cut.select(
        key, "n_shared", _rendered(F.slice("_a", F.lit(1), F.col("n_shared"))).alias("prompt"),
        _rendered(rest("_a")).alias("chosen"), _trained(rest("_a")).alias("chosen_mask"),
        _rendered(rest("_b")).alias("rejected"), _trained(rest("_b")).alias("rejected_mask"))
