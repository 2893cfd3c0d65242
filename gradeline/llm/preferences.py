"""Preference pairs as one prompt and two completions with loss masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def render_turn(turn: Column) -> Column:
    """A turn between its markers. Markers inside a text are broken up by a
    space, so that no text can pose as another turn."""
    safe = lambda part: F.replace(F.coalesce(part, F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|im_start|>"), safe(turn["role"]), F.lit("\n"), safe(turn["text"]),
                    F.lit("<|im_end|>\n"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, render_turn), "")


def common_turns(chosen: Column, rejected: Column) -> Column:
    """Number of leading turns with the same role and text in both."""
    same = F.zip_with(chosen, rejected, lambda a, b: a.eqNullSafe(b) & a.isNotNull() & b.isNotNull())
    differs = F.array_position(same, F.lit(False)).cast("int")
    return F.when(differs == 0, F.size(same)).otherwise(differs - 1)


def _trained_spans(turns: Column) -> Column:
    """Code points of a completion that count for the loss: the text and end
    marker of each assistant turn."""
    begin = F.struct(F.lit(0).alias("stop"), F.array().cast("array<struct<start:int,stop:int>>").alias("spans"))

    def step(done: Column, turn: Column) -> Column:
        stop = done["stop"] + F.length(render_turn(turn))
        start = done["stop"] + F.length(F.concat(F.lit("<|im_start|>"), turn["role"], F.lit("\n")))
        span = F.array(F.struct(start.alias("start"), (stop - 1).alias("stop")))
        trained = turn["role"].eqNullSafe(TRAINED_ROLE)
        return F.struct(stop.alias("stop"), F.when(
            trained, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(turns, begin, step, lambda done: done["spans"])


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Render each pair's shared turns once, and what follows them twice.

    ``pairs`` needs ``pair_id`` and the arrays ``chosen`` and ``rejected`` of
    turns with ``role`` and ``text``; other columns are ignored. Returns one
    row per input row: ``pair_id``, ``n_common`` turns, ``prompt``,
    ``chosen``, ``rejected`` (completions), ``chosen_spans``,
    ``rejected_spans`` (what counts for the loss) and ``usable``, false where
    either completion has nothing to train on. A null conversation is empty.
    """
    turns = "array<struct<role:string,text:string>>"
    sides = pairs.select("pair_id", *(
        F.coalesce(F.transform(side, lambda t: F.struct(
            t["role"].alias("role"), t["text"].alias("text"))), F.array().cast(turns)).alias(side)
        for side in ("chosen", "rejected")))
    cut = sides.withColumn("n_common", common_turns(F.col("chosen"), F.col("rejected")))
    rest = lambda side: F.slice(side, F.col("n_common") + 1, F.greatest(F.size(side), F.lit(1)))
    parts = cut.select(
        "pair_id", "n_common", F.slice("chosen", F.lit(1), F.col("n_common")).alias("shared"),
        rest("chosen").alias("chosen"), rest("rejected").alias("rejected"))
    return parts.select(
        "pair_id", "n_common", _render(F.col("shared")).alias("prompt"),
        _render(F.col("chosen")).alias("chosen"), _render(F.col("rejected")).alias("rejected"),
        _trained_spans(F.col("chosen")).alias("chosen_spans"),
        _trained_spans(F.col("rejected")).alias("rejected_spans")).withColumn(
        "usable", (F.size("chosen_spans") > 0) & (F.size("rejected_spans") > 0))
