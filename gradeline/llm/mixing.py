"""Mixing document sources to target sizes by entropy balancing.

The mix should hold a given number of words of each source, keep the corpus's
shares of languages as far as that allows, and otherwise change documents as
little as possible. Minimising the relative entropy of the new word counts
gives each document the rate ``exp(a[source] + b[lang])``, at most
``max_copies``. The multipliers solve the convex dual problem: distributed Newton
steps find those of the languages, and those of the sources follow from them.
Whole copies then come from the rates.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from gradeline.sources.tables import WorkTables


#: How firmly language shares give way to source targets, which always hold.
LANG_SLACK = 0.1
#: How far a language may miss its equation, as a share of its words.
TOLERANCE = 1e-4
#: Copies are rounded in runs of about this many documents of equal size.
ROUNDING_RUN = 100_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_copies: int) -> DataFrame:
    """Target words of each ``source``, from its ``source_size``.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share the sum of all sizes by them. No target exceeds ``max_copies`` times
    its source; the excess is shared by weight among the others. Sorted by the
    level at which they fill up, the full sources come first, so running sums
    give the common level of the rest.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(order) - 1) % len(weights))
    limit = F.col("source_size") * float(max_copies)
    ranked = sizes.withColumn("weight", weight).withColumn("full_at", limit / F.col("weight"))
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    levelled = ranked.withColumn("level", left / F.sum("weight").over(onwards))
    common = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return levelled.withColumn("target", F.least(
        limit, F.coalesce(common * F.col("weight"), limit))).select("source", "source_size", "target")


def _full(max_copies: int) -> Column:
    return F.col("target") >= F.col("source_size") * (max_copies * (1 - 1e-9))


def source_multiplier(words: np.ndarray, b: np.ndarray, target: float, max_copies: int) -> float:
    """The ``a`` at which ``words * min(max_copies, exp(a + b))`` sum to ``target``.

    Languages reach the limit on copies in the order of ``b``. If those before
    one are full, the others share what is left of the target. This holds from
    the first language that then stays within the limit.
    """
    order = np.argsort(-b)
    words, b = words[order], b[order]
    left = target - max_copies * (np.cumsum(words) - words)
    rest = np.cumsum((words * np.exp(b))[::-1])[::-1]
    shared = np.log(np.maximum(left, 1e-300) / rest)
    return shared[np.argmax((left > 0) & (shared + b <= math.log(max_copies) + 1e-9))]


class Dual(NamedTuple):
    """The dual problem at some multipliers of the languages, those of the
    sources being solved: its value, falling slope and curvature."""

    value: float
    pull: np.ndarray
    curve: np.ndarray

    def plus(self, other: Dual) -> Dual:
        return Dual(*(mine + theirs for mine, theirs in zip(self, other)))


def _dual_of_sources(sources: Iterable[Row], b: np.ndarray, max_copies: int) -> Dual:
    value, pull, curve = 0.0, np.zeros(len(b)), np.zeros((len(b), len(b)))
    for row in sources:
        langs, words = np.array(row["langs"]), np.array(row["words"], float)
        a = source_multiplier(words, b[langs], row["target"], max_copies)
        power = a + b[langs]
        free = power < math.log(max_copies)
        rate = np.where(free, np.exp(power), max_copies)
        value += words @ np.where(free, rate, max_copies * (1 + power - math.log(max_copies))) - row["target"] * a
        pull[langs] -= words * rate
        moving = np.where(free, words * rate, 0.0)
        curve[langs, langs] += moving
        curve[np.ix_(langs, langs)] -= np.outer(moving, moving) / max(moving.sum(), 1e-300)
    return Dual(value, pull, curve)


def language_multipliers(sources: DataFrame, lang_words: np.ndarray, max_copies: int) -> np.ndarray:
    """``b`` of each language, by Newton steps until every language's equation holds.

    ``sources`` has a row per source: ``target``, and the numbers (``langs``)
    and ``words`` of its languages. Each step is one pass over it, in which
    tasks add up their sources' slopes and curvatures. The driver holds one
    number per pair of languages. A step that overshoots is halved.
    """
    slack, total = LANG_SLACK * lang_words, lang_words.sum()

    def dual(b: np.ndarray) -> Dual:
        own = Dual(slack @ b**2 / 2 - lang_words @ b, lang_words - slack * b, np.diag(slack))
        return sources.rdd.mapPartitions(lambda part: [_dual_of_sources(part, b, max_copies)]).treeReduce(Dual.plus).plus(own)

    b = np.zeros(len(lang_words))
    here = dual(b)
    while (np.abs(here.pull) > TOLERANCE * np.maximum(lang_words, 1e-6 * total)).any():
        step = np.linalg.solve(here.curve, here.pull)
        there = dual(b + step)
        while there.value > here.value + 1e-12 * total or there.pull @ step < -0.5 * (here.pull @ step):
            step = step / 2
            there = dual(b + step)
        b, here = b + step, there
    return b


def balanced_rates(words: DataFrame, targets: DataFrame, tables: WorkTables, max_copies: int) -> DataFrame:
    """The ``rate`` of each ``source`` and ``lang``, given their ``words``.
    Sources whose target takes all they may give, or nothing, are left out."""
    targets = targets.where(~_full(max_copies) & (F.col("target") > 0)).withColumnRenamed("source", "target_source")
    cells = tables.store(
        words.where("words > 0").join(targets, F.col("source").eqNullSafe(F.col("target_source")))
        .select("source", "lang", "words", "target"), "cells")
    by_lang = cells.groupBy("lang").agg(F.sum("words").alias("words")).orderBy("lang").collect()
    numbers = {row["lang"]: i for i, row in enumerate(by_lang)}
    schema = "source string, target double, langs array<int>, words array<long>"
    sources = tables.store(
        cells.groupBy("source").agg(F.first("target").alias("target"), F.sort_array(F.collect_list(F.struct("lang", "words"))).alias("cells"))
        .rdd.map(lambda row: (row["source"], row["target"], [numbers[cell["lang"]] for cell in row["cells"]],
                              [cell["words"] for cell in row["cells"]])).toDF(schema), "sources")
    b = language_multipliers(sources, np.array([row["words"] for row in by_lang], float), max_copies) if by_lang else None
    names = list(numbers)

    def rates(row: Row) -> Iterator[tuple[str | None, str | None, float]]:
        own = b[row["langs"]]
        a = source_multiplier(np.array(row["words"], float), own, row["target"], max_copies)
        for lang, rate in zip(row["langs"], np.minimum(max_copies, np.exp(a + own))):
            # The order in which tasks' sums meet shows only in later digits.
            yield row["source"], names[lang], round(float(rate), 9)

    return tables.store(sources.rdd.flatMap(rates).toDF("source string, lang string, rate double"), "rates")


def whole_copies(classes: pd.DataFrame, max_copies: int) -> pd.DataFrame:
    """Copies per document (``share``) in each size class of one source.

    From the longest documents to the shortest, each class makes up for the
    words that rounding has left over so far. A source's words so end about
    half a short document off the target. There are as many classes as sizes,
    however many documents the source has.
    """
    classes = classes.sort_values(["size", "lang"], ascending=False)
    shares, owed = [], 0.0
    for size, n, rate in zip(classes["size"], classes["n"], classes["rate"]):
        owed += n * rate * size
        copies = min(max_copies * n, max(0, round(owed / size))) if size else n
        owed -= copies * size
        shares.append(copies / n)
    return classes.assign(share=shares)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` needs ``doc_id``, ``source``, ``lang`` and ``size`` (words).
    Returns every row with all its columns in the struct ``row``, and
    ``source_size``, ``target``, ``rate`` and ``copies``. Null sources and
    languages are groups of their own. A document of size 0 is taken once.

    Documents of one source, language and size share one rate. ``whole_copies``
    fixes how many copies such a class gets in all, and they are dealt evenly
    over its documents.
    """
    tables = WorkTables(docs.sparkSession, "mixing")
    counts = tables.store(docs.groupBy("source", "lang", "size").agg(F.count("*").alias("n")), "counts")
    words = counts.groupBy("source", "lang").agg(F.sum(F.col("n") * F.col("size")).alias("words"))
    sizes = counts.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = tables.store(source_targets(sizes, weights, max_copies), "targets")
    rates = balanced_rates(words, targets, tables, max_copies)

    def matched(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        renamed = right.withColumnsRenamed({key: f"_{key}" for key in keys})
        same = [left[key].eqNullSafe(renamed[f"_{key}"]) for key in keys]
        return left.join(renamed, same, "left").drop(*(f"_{key}" for key in keys))

    rated = matched(matched(counts, rates, "source", "lang"), targets, "source").withColumn(
        "rate", F.when(_full(max_copies), float(max_copies)).when(F.col("target") <= 0, 0.0)
        .otherwise(F.coalesce("rate", F.lit(1.0))))
    shared = rated.withColumn("share", F.lit(None).cast("double")).schema
    classes = tables.store(rated.groupBy("source").applyInPandas(
        lambda group: whole_copies(group, max_copies), shared), "classes")
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", "source", "lang", "size")
    placed = matched(keyed, classes, "source", "lang", "size").withColumn(
        "run", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / ROUNDING_RUN)))
    turn = F.row_number().over(Window.partitionBy("source", "lang", "size", "run").orderBy("doc_id"))
    upto = lambda k: F.floor(k * F.col("share") + 0.5)
    return placed.withColumn("turn", turn).select(
        "row", "source_size", "target", "rate",
        F.least(F.lit(max_copies), upto(F.col("turn")) - upto(F.col("turn") - 1)).cast("int").alias("copies"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """The mix itself: each document as often as it is taken, numbered in ``copy``.
    That column of an earlier mix is replaced."""
    docs = docs.drop("copy")
    sized = docs.select(F.struct("*").alias("doc"), "doc_id", "source", "lang", word_count(F.col("text")).alias("size"))
    return (mix_sources(sized, weights, max_copies).where("copies > 0")
            .select("row.doc.*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")))
