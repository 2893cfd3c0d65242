"""Dimensional modelling: the visit fact and the restaurant, cuisine and
date dimensions of the Gold star schema, plus the visit enrichment join.

Row order in the source carries no meaning, so "first" and "latest" are made
explicit with an ordering column (``row_id`` for the snapshot). Builders group
with partial aggregation, which keeps a restaurant or visit holding a large
share of all rows from landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeline.functions import first_non_null, latest_non_null
from gradeline.operators.hashes import split_by_keys
from gradeline.operators.numbering import number_rows

VISIT_KEY = ("camis", "inspection_date", "inspection_type")
# Visit outcome columns taken from the first row where they are present.
VISIT_FIELDS = ("action", "score", "grade", "grade_date")
RESTAURANT_ATTRIBUTES = (
    "dba", "boro", "building", "street", "zipcode", "phone", "latitude",
    "longitude", "cuisine_description", "nta", "community_board", "council_district",
)
CRITICAL = "Critical"


def _order(order: str | Column) -> Column:
    return F.col(order) if isinstance(order, str) else order


def _distinct_outcomes(rows: DataFrame, order: Column) -> DataFrame:
    """Rows reduced to one per visit and combination of outcome values, with
    the smallest order and the citation counts of each.

    Most citations of a visit repeat its outcome. Plain grouping keys, counts
    and a numeric minimum let Spark hash the many raw rows; picking values by
    order, which needs sorted input for text, then sees only the few left.
    """
    complete = [F.col(c).isNotNull() for c in VISIT_KEY]
    return rows.where(complete[0] & complete[1] & complete[2]).groupBy(*VISIT_KEY, *VISIT_FIELDS).agg(
        F.min(order).alias("_order"),
        F.count("violation_code").alias("violation_count"),
        F.count_if(F.col("critical_flag") == F.lit(CRITICAL)).alias("critical_violation_count"))


def _first_outcomes() -> list[Column]:
    return [first_non_null(F.col(c), F.col("_order")).alias(c) for c in VISIT_FIELDS]


def fact_inspections(silver: DataFrame, order: str | Column = "row_id") -> DataFrame:
    """Roll citations up to one row per visit (camis, inspection_date, inspection_type).

    Rows missing any key part are dropped. ``action``, ``score``, ``grade``
    and ``grade_date`` each come from the earliest row (by ``order``) where
    they are present. ``violation_count`` counts non-null codes, repeats
    included; ``critical_violation_count`` counts rows flagged exactly
    'Critical', whatever the code; ``has_violation`` is any code present.
    """
    counts = [F.sum(c).alias(c) for c in ("violation_count", "critical_violation_count")]
    return (_distinct_outcomes(silver, _order(order)).groupBy(*VISIT_KEY).agg(*_first_outcomes(), *counts)
            .withColumn("has_violation", F.col("violation_count") > 0))


def visit_outcomes(rows: DataFrame, order: str | Column = "row_id") -> DataFrame:
    """The visit fact without its violation counts: one row per visit with
    ``action``, ``score``, ``grade``, ``grade_date`` and ``has_violation``.

    These values do not change under deduplication (a removed copy carries
    the same values as the kept copy, whose order is smaller, and existence
    ignores copies), so reports that need only them can start from cleaned
    rows and skip the stored copy of whole rows that deduplication makes.
    """
    return (_distinct_outcomes(rows, _order(order)).groupBy(*VISIT_KEY)
            .agg(*_first_outcomes(), (F.sum("violation_count") > 0).alias("has_violation")))


def dim_restaurant(silver: DataFrame, ties: Sequence[str | Column] = ("row_id",),
                   attributes: Sequence[str] = RESTAURANT_ATTRIBUTES) -> DataFrame:
    """One row per non-null camis; each attribute separately takes the value
    of the most recent row where it is present.

    Later ``record_date`` is more recent, undated rows come after all dated
    ones, and then the smallest of the numeric ``ties`` wins. An output row can
    mix values from several source rows. Attributes absent from the input are
    skipped. Rows that repeat all attributes of a restaurant on one date are
    first reduced to one.
    """
    present = [a for a in attributes if a in silver.columns]
    negated = [-_order(tie) for tie in ties]
    versions = silver.where(F.col("camis").isNotNull()).groupBy("camis", "record_date", *present).agg(
        F.max(negated[0] if len(negated) == 1 else F.struct(*negated)).alias("_tie"))
    recency = F.struct(F.col("record_date").isNotNull(), F.col("record_date"), F.col("_tie"))
    return versions.groupBy("camis").agg(*[latest_non_null(F.col(a), recency).alias(a) for a in present])


def recent_records(silver: DataFrame, attributes: Sequence[str] = RESTAURANT_ATTRIBUTES) -> DataFrame:
    """The rows that :func:`dim_restaurant` can take a value from, and few others.

    Rows older than a restaurant's latest row with all attributes do not matter.
    Finding that out takes the restaurants and dates alone, so the dimension need
    not shuffle the attributes of every row. ``silver`` is read twice and should
    be a written table.
    """
    known = silver.where(F.col("camis").isNotNull())
    complete = F.forall(F.array(*[F.col(a).isNotNull() for a in attributes if a in silver.columns]), lambda c: c)
    dates = known.groupBy("camis", "record_date").agg(F.bool_or(complete).alias("_complete"))
    since = F.max(F.when(F.col("_complete"), F.col("record_date"))).over(Window.partitionBy("camis"))
    needed = dates.withColumn("_since", since).where("_since IS NULL OR record_date >= _since")
    return split_by_keys(known, needed.select("camis", "record_date"))[1]


def number_sorted(values: DataFrame, column: str, id_column: str) -> DataFrame:
    """Number the distinct values of ``column`` 1, 2, 3... in ascending binary order.

    The input is first reduced to distinct values (partial aggregation);
    numbering then runs per sorted range (see :mod:`gradeline.operators.numbering`).
    """
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    return number_rows(distinct, [F.col(column).asc()], id_column).select(id_column, column)


def dim_cuisine(silver: DataFrame) -> DataFrame:
    """Distinct non-null cuisines numbered in sorted order (ids follow the data)."""
    return number_sorted(silver, "cuisine_description", "cuisine_id")


def dim_date(silver: DataFrame) -> DataFrame:
    """Observed non-null inspection dates with calendar parts and English names."""
    d = F.col("inspection_date")
    return (silver.select(d).where(d.isNotNull()).distinct()
            .select(d,
                    F.year(d).alias("year"),
                    F.month(d).alias("month"),
                    F.date_format(d, "MMMM").alias("month_name"),
                    F.quarter(d).alias("quarter"),
                    F.date_format(d, "EEEE").alias("day_of_week")))


def enrich_visits(fact: DataFrame, restaurants: DataFrame,
                  columns: Sequence[str] = ("dba", "boro", "cuisine_description")) -> DataFrame:
    """Attach the restaurant's current attributes to each visit (left join on camis).

    The dimension has one row per camis, so the join keeps the fact's row
    count. Spark's adaptive execution broadcasts the dimension when its
    measured size is under the broadcast threshold and otherwise uses a
    sort-merge join whose skewed partitions it splits.
    """
    return fact.join(restaurants.select("camis", *columns), on="camis", how="left")
