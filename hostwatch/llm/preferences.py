"""Preference formatting: one prompt and two masked completions from a chosen and a rejected conversation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: The role whose turns are learnt.
LEARNT = "assistant"


def _turns(turns: DataFrame, name: str) -> DataFrame:
    """The turns of each pair in order; one conversation is one training row, so it is held in one."""
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.where("pair_id is not null").groupBy("pair_id").agg(F.array_sort(F.collect_set(turn)).alias(name))


def _rendered(turn: F.Column) -> F.Column:
    """A turn between its markers; markers inside a text are broken up, so that it can't open a turn."""
    text = F.regexp_replace(turn["text"], r"<\|(im_start|im_end)\|>", "<| $1 |>")
    return F.concat(F.lit(START), turn["role"], F.lit("\n"), text, F.lit(END + "\n"))


def _text(turns: F.Column) -> F.Column:
    return F.array_join(F.transform(turns, _rendered), "")


def _learnt_spans(turns: F.Column) -> F.Column:
    """First character and end of each learnt text with its end marker, within the rendered turns."""
    def add(state: F.Column, turn: F.Column) -> F.Column:
        end = state["at"] + F.length(_rendered(turn))
        span = F.struct((state["at"] + len(START) + 1 + F.length(turn["role"])).alias("first"), (end - 1).alias("end"))
        return F.struct(end.alias("at"), F.when(turn["role"] == LEARNT, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first:int,end:int>>").alias("spans"))
    return F.aggregate(turns, start, add, lambda state: state["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """A row per pair: ``prompt``, and ``chosen`` and ``rejected`` completions with the spans to learn.

    Both tables have ``pair_id``, ``turn``, ``role`` and ``text``. The prompt is the longest run of first turns
    that are equal in role and text; it is rendered once and never learnt. In the completions only the
    assistant's texts are learnt, each with its end marker; ``chosen_spans`` and ``rejected_spans`` hold them as
    characters. Equal conversations have two empty completions. Pairs without one of the conversations are left
    out, repeated turns count once, a NULL role is a user's, and a NULL text is empty.
    """
    pairs = _turns(chosen, "a").join(_turns(rejected, "b"), "pair_id")
    equal = F.zip_with("a", "b", lambda x, y: F.coalesce((x["role"] == y["role"]) & (x["text"] == y["text"]), F.lit(False)))
    first_difference = F.array_position(equal, False)
    pairs = pairs.withColumn("common", F.when(first_difference == 0, F.size("a")).otherwise(first_difference - 1).cast("int"))
    rest = lambda name: F.slice(name, F.col("common") + 1, F.size(name))
    return pairs.select(
        "pair_id", F.col("common").alias("prompt_turns"), _text(F.slice("a", F.lit(1), F.col("common"))).alias("prompt"),
        _text(rest("a")).alias("chosen"), _learnt_spans(rest("a")).alias("chosen_spans"),
        _text(rest("b")).alias("rejected"), _learnt_spans(rest("b")).alias("rejected_spans"))
