"""Text quality filtering with thresholds learned per language and source.

Fixed cutoffs misjudge a source whose texts are unlike the rest. Here every
source's own distribution sets its limits: quantile sketches of each measure
are built per language and source, and a text is rejected when it lies far
outside the middle half of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeline.llm.common import let, row_key, words
from gradeline.sources.tables import WorkTables

SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: Each measure with the least spread assumed between its quartiles, so that a
#: group of near-identical values does not reject every small difference.
MEASURES = {"word_length": 0.5, "symbol_rate": 0.01, "dup_line_rate": 0.1}
#: Quartile distances beyond the quartiles at which a text is rejected.
FENCE = 3.0
#: A source with this many texts in a language counts as much as the whole
#: language for its limits, one with more counts more.
EVEN_GROUP = 20


def repeated_words(found: Column) -> Column:
    """Number of words in five-word windows that the text holds twice or more.

    Sorting the windows' hashes brings equal ones together, so the work stays
    close to linear in the length of the text.
    """
    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(
            windows, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))

        def repeats(ordered: Column) -> Column:
            return F.filter(ordered, lambda x, i: (
                F.get(ordered, i - 1)["hash"].eqNullSafe(x["hash"])
                | F.get(ordered, i + 1)["hash"].eqNullSafe(x["hash"])))

        def total(starts: Column) -> Column:
            steps = F.transform(starts, lambda s, i: F.least(
                F.lit(WINDOW_WORDS), F.get(starts, i + 1) - s))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        starts = F.array_sort(F.transform(let(placed, repeats), lambda x: x["place"]))
        return let(starts, total)

    def count(windows: Column) -> Column:
        distinct = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(distinct, F.lit(0)).otherwise(covered(windows))

    def hashes(found: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(found) - WINDOW_WORDS),
            lambda i: F.xxhash64(*(F.get(found, i + k) for k in range(WINDOW_WORDS))))

    return let(found, lambda w: F.when(
        F.size(w) <= WINDOW_WORDS, F.lit(0)).otherwise(let(hashes(w), count)))


def text_measures(text: Column) -> Column:
    """A struct of word, symbol, line and repetition counts of a text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(words(text), lambda w: let(lines, lambda ls: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size(ls).cast("long").alias("n_lines"),
        (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words"))))


def _rates(measured: DataFrame) -> DataFrame:
    return measured.withColumns({
        "word_length": F.expr("try_divide(word_chars, n_words)"),
        "symbol_rate": F.expr("try_divide(n_symbols, word_chars)"),
        "dup_line_rate": F.expr("try_divide(n_dup_lines, n_lines)")})


def learned_limits(measured: DataFrame) -> DataFrame:
    """Lower and upper limit of each measure per ``lang`` and ``source``.

    The sketches of a language's sources merge into one for the language,
    without another pass over the texts. A source's quartiles are drawn towards
    those of its language, the more the fewer texts it has.
    """
    sketches = measured.groupBy("lang", "source").agg(
        *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))
    by_lang = sketches.groupBy("lang").agg(
        *(F.kll_merge_agg_double(m).alias(f"{m}_of_lang") for m in MEASURES)
    ).withColumnRenamed("lang", "whole_lang")

    def limits(name: str, spread: float) -> Column:
        quartiles = lambda sketch: F.when(
            F.kll_sketch_get_n_double(sketch) > 0,
            F.kll_sketch_get_quantile_double(sketch, F.array(F.lit(0.25), F.lit(0.75))))
        texts = F.kll_sketch_get_n_double(name)
        own, whole = quartiles(F.col(name)), quartiles(F.col(f"{name}_of_lang"))
        low, high = (F.coalesce(
            (texts * F.get(own, F.lit(i)) + EVEN_GROUP * F.get(whole, F.lit(i))) / (texts + EVEN_GROUP),
            F.get(whole, F.lit(i))) for i in range(2))
        width = FENCE * F.greatest(high - low, F.lit(spread))
        return F.struct((low - width).alias("low"), (high + width).alias("high"))

    return sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("whole_lang"))).select(
        F.col("lang").alias("group_lang"), F.col("source").alias("group_source"),
        *(limits(name, spread).alias(f"{name}_limits") for name, spread in MEASURES.items()))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measures and verdict for each document.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns
    are ignored. Returns one row per input row: ``doc_id``, ``row_hash`` (tells
    rows with one id apart), ``lang``, ``source``, the counts of
    ``text_measures``, the rates, ``base_failed`` (under ten words, or over a
    fifth of them in repeated windows) and ``kept``. A null text has no words
    and fails; null languages and sources are groups of their own.
    """
    tables = WorkTables(docs.sparkSession, "quality")
    measured = tables.store(_rates(docs.select(
        "doc_id", _row_hash(docs).alias("row_hash"), "lang", "source",
        text_measures(F.col("text")).alias("m")).select(
        "doc_id", "row_hash", "lang", "source", "m.*")), "measures")
    limits = tables.store(learned_limits(measured), "limits")
    same_group = F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(
        F.col("group_source"))
    within = [F.col(m).between(F.col(f"{m}_limits.low"), F.col(f"{m}_limits.high")) for m in MEASURES]
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        measured.join(limits, same_group, "left")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(
            within[0] & within[1] & within[2], F.lit(False)))
        .select(*measured.columns, "base_failed", "kept"))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``judge_quality`` rejects."""
    rejected = judge_quality(docs).where("not kept").select(
        row_key(F.col("doc_id")).alias("rejected_key"), F.col("row_hash").alias("rejected_hash"))
    rejected = WorkTables(docs.sparkSession, "quality").store(rejected, "rejected")
    same = (row_key(docs["doc_id"]) == rejected["rejected_key"]) & (
        _row_hash(docs) == rejected["rejected_hash"])
    return docs.join(rejected, same, "left_anti")


def _row_hash(docs: DataFrame) -> Column:
    return F.xxhash64(docs["text"], docs["lang"], docs["source"])
