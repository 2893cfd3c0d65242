"""Repair of conversations whose turns are blank, repeated, cut off or out of turn.

A conversation is sound if its roles read: perhaps a system turn, then user and
assistant in turn. Each turn can be kept (K), given the role that is due (R) or
deleted (D), and empty turns can be inserted (I). The cheapest edits win, and of
equally cheap ones those whose letters, the audit, come first in ASCII order.

Spark sorts the turns and writes each as one letter. The cost of repairing the
rest of a conversation is worked out from its end for each role that may come
next. Edits that keep to the least cost link one such node to another. Nodes are
then ranked by the first 1, 2, 4, ... letters of the least audit from there, with
pointers that double along. Conversations of one rank have one audit, which is
read once, again by doubling pointers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeline.sources.tables import WorkTables

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
#: What the repaired turns so far end with, and what each of these calls for.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)
#: Edits in ASCII order. The end of an audit ranks before all of them.
EDITS = "DIKR"
#: Turns whose letters are joined at a time.
STRETCH = 4096


class Repair(NamedTuple):
    """``reports`` has one row per conversation, ``turns`` one per repaired turn."""

    reports: DataFrame
    turns: DataFrame


@cache
def _edits_before(letter: str, costs: tuple[float, ...]) -> tuple[tuple[float, ...], float, tuple]:
    """Costs from just before a turn, given those after it; ``letter`` is empty at the end.

    The least cost is taken off and returned beside them, so that few sets of
    costs occur. Last come the links of the cheapest edits: for each node and
    edit how far ahead the next node lies, or 0. A turn has four nodes.
    """
    links = []
    for state, due in enumerate(DUE):
        ways = {}
        if letter:
            ways["D"] = DELETE + costs[state], 4
        if letter not in ("", "d"):
            cut_off = CUT_OFF * letter.isupper()
            kept = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(letter.lower())
            ways["R"] = REROLE + cut_off + costs[due], 4 + due - state
            if kept == due or (kept == SYSTEM and state == NOTHING):
                ways["K"] = KEEP + cut_off + costs[kept], 4 + kept - state
        links.append(ways)
    least = [min((cost for cost, _ in ways.values()), default=costs[state]) for state, ways in enumerate(links)]
    for _ in range(2):
        least = [min(cost, INSERT + least[due]) for cost, due in zip(least, DUE)]
    for state, due in enumerate(DUE):
        links[state]["I"] = INSERT + least[due], due - state
    cheapest = tuple(
        tuple(ways[edit][1] if edit in ways and ways[edit][0] == cost else 0 for edit in EDITS)
        for ways, cost in zip(links, least))
    base = min(least)
    return tuple(cost - base for cost in least), base, cheapest


def least_audits(conversations: list[str]) -> tuple[list[int], list[str]]:
    """Least cost and audit of each conversation, given as the letters of its turns.

    ``s``, ``u`` and ``a`` are turns of a system, user or assistant and ``o`` of
    anyone else, in upper case if cut off; ``d`` is a turn that has to go.
    """
    totals, steps, starts = [], [], []
    for letters in conversations:
        costs, total, found = (0, math.inf, math.inf, 0), 0, []
        for letter in ["", *reversed(letters)]:
            costs, base, links = _edits_before(letter, costs)
            total += base
            found.append(links)
        starts.append(4 * len(steps))
        steps.extend(reversed(found))
        totals.append(total + costs[NOTHING])

    numbers = {links: i for i, links in enumerate(dict.fromkeys(steps))}
    links = np.array(list(numbers))[[numbers[links] for links in steps]].reshape(-1, len(EDITS))
    edit = (links != 0).argmax(axis=1)
    ahead = links[np.arange(len(links)), edit]
    letter, following = np.where(ahead != 0, edit + 1, 0), np.arange(len(links)) + ahead

    rank, jump = letter, following
    while (letter[jump] > 0).any():
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]

    _, firsts, same = np.unique(rank[starts], return_index=True, return_inverse=True)
    node = np.array(starts)[firsts]
    owner, place = np.arange(len(node)), np.zeros(len(node), np.int64)
    length, jump = 1, following
    while (letter[further := jump[node]] > 0).any():
        going = letter[further] > 0
        node = np.r_[node, further[going]]
        owner, place = np.r_[owner, owner[going]], np.r_[place, place[going] + length]
        length, jump = 2 * length, jump[jump]
    in_order = np.lexsort((place, owner))
    text = np.frombuffer(b"." + EDITS.encode(), np.uint8)[letter[node[in_order]]].tobytes().decode()
    ends = np.cumsum(np.bincount(owner, minlength=len(firsts)))
    audits = [text[start:end].rstrip(".") for start, end in zip([0, *ends], ends)]
    return totals, [audits[i] for i in same]


def _inspected(turns: DataFrame) -> DataFrame:
    """The turns in order, each with its letter, first fault and ties to the turn before."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    before = lambda value: F.lag(value).over(by_turn)
    initial, end = F.substring("role", 1, 1), F.rtrim(F.col("text"), F.lit(" \t\n\v\f\r"))
    ordered = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), text("role"),
        text("text")).withColumns({
            "place": F.row_number().over(by_turn) - 1,
            "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(before("turn")),
            "illegal": ~F.concat(before(initial), initial).isin("su", "ua", "au")})
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    fault = (F.when(end == "", "blank").when(again, "duplicate")
             .when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated"))
    speaker = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return ordered.withColumn("fault", fault).withColumn(
        "letter", F.when(F.col("fault").isin("blank", "duplicate"), "d")
        .when(F.col("fault").isNotNull(), F.upper(speaker)).otherwise(speaker))


def _reports(inspected: DataFrame) -> DataFrame:
    """Counts and letters per conversation, joined in stretches first."""
    faults = ["blank", "duplicate", "truncated"]
    in_order = lambda place, text: F.array_join(F.array_sort(F.collect_list(F.struct(place, text)))[text], "")
    stretches = inspected.groupBy("conv_id", F.floor(F.col("place") / STRETCH).alias("stretch")).agg(
        in_order("place", "letter").alias("letters"), F.min("turn").alias("least"), F.max("turn").alias("most"),
        F.count_if("new_turn").alias("turns"), F.count_if("illegal").alias("illegal"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in faults))
    return stretches.groupBy("conv_id").agg(
        in_order("stretch", "letters").alias("letters"),
        F.coalesce(F.max("most") - F.min("least") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
        *(F.sum(name).alias(name) for name in (*faults, "illegal")))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> Repair:
    """The cheapest repair of each conversation.

    ``turns`` needs ``conv_id`` and ``turn`` (whole numbers), ``role`` and
    ``text``; other columns are ignored. Turns are ordered by ``turn``, null
    first, then by role and text. Null roles and texts are empty, and turns
    without a ``conv_id`` are left out. ``conversations`` may name further
    ``conv_id`` that have no turns.

    Only a role's first letter counts: ``s`` for system, ``u``, ``a``. A turn is
    ``blank``, else ``duplicate`` if its role and text occurred before, else
    ``truncated`` if it does not end in ``.``, ``!`` or ``?``. Blank and duplicate
    turns have to go. A deletion costs 2, a new role 1 and an insertion 5, and so
    does each truncated turn that stays.

    ``reports`` has ``conv_id``, ``gaps`` (numbers missing between the first and
    the last ``turn``), the number of turns with each fault, ``illegal`` (turns
    whose role cannot follow the one before), ``cost`` and ``audit``. Without
    turns, all are 0 and the audit is empty. ``turns`` has the repaired turns:
    ``conv_id``, ``place`` from 0, ``role``, ``text`` and ``edit``.
    """
    tables = WorkTables(turns.sparkSession, "turn-repair")
    inspected = tables.store(_inspected(turns), "inspected")
    counted = _reports(inspected)

    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                costs, audits = least_audits(batch["letters"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(costs, pa.int64()), pa.array(audits)],
                    [*batch.schema.names, "cost", "audit"])

    schema = counted.withColumns({"cost": F.lit(0).cast("long"), "audit": F.lit("")}).schema
    audits = tables.store(counted.mapInArrow(audited, schema), "audits")
    reports = audits.drop("letters")
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        reports = ids.distinct().join(reports, "conv_id", "left").fillna(0).fillna("")
    return Repair(reports, _repaired(inspected, audits))


def _repaired(inspected: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that the edits of each audit leave."""
    so_far = Window.partitionBy("conv_id").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    number = lambda condition: F.count_if(condition).over(so_far) - 1
    gone = F.length(F.regexp_extract("audit", "^D*", 0)) + 1
    first = F.concat(F.col("audit").substr(gone, F.lit(1)), F.col("letters").substr(gone, F.lit(1)))
    edits = audits.select(
        "conv_id", F.lower(first).eqNullSafe("ks").cast("int").alias("system"),
        F.posexplode(F.regexp_extract_all("audit", F.lit("."), F.lit(0))).alias("nth", "edit")).select(
        "conv_id", "system", "edit", number(F.col("edit") != "D").alias("place"),
        F.when(F.col("edit") != "I", number(F.col("edit") != "I")).alias("source")).where("edit != 'D'")
    due = F.when((F.col("place") - F.col("system")) % 2 == 0, "user").otherwise("assistant")
    sources = inspected.select("conv_id", F.col("place").alias("source"), "role", "text")
    return edits.join(sources, ["conv_id", "source"], "left").select(
        "conv_id", "place", F.when(F.col("edit") == "K", F.col("role")).otherwise(due).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), "edit")
