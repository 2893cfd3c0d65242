"""Further analyses over visits and Silver rows: pivots, rates, histograms,
rankings and per-borough trends.

All groupings aggregate partially before their shuffle. Windows run either
over already-aggregated rows whose count is bounded by a calendar or a
category domain (months, years, violation codes), or with a rank filter that
Spark pushes below the shuffle as a per-task group limit.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeline.functions import round_half_even
from gradeline.operators.numbering import number_rows
from gradeline.operators.reports import BOROUGHS, month_start, rolling_mean, scored


def _year_month(ts: str = "inspection_date"):
    return F.date_format(month_start(ts), "yyyy-MM")


def cuisine_borough_matrix(visits: DataFrame, boroughs: Sequence[str] = BOROUGHS) -> DataFrame:
    """Mean score per cuisine, one column per borough plus all boroughs.

    Written as conditional means in one aggregation rather than ``pivot``,
    which would first scan the data for the pivot values.
    """
    cols = [F.avg(F.when(F.col("boro") == b, F.col("score"))).alias(b.lower().replace(" ", "_"))
            for b in boroughs]
    return (scored(visits).where(F.col("cuisine_description").isNotNull())
            .groupBy("cuisine_description")
            .agg(*cols, F.avg("score").alias("all_boroughs"), F.count(F.lit(1)).alias("total_inspections")))


def critical_rate_by_borough_month(visits: DataFrame) -> DataFrame:
    """Critical citations per 100 scored visits per borough and month (unrounded)."""
    return (scored(visits)
            .groupBy("boro", _year_month().alias("year_month"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.sum("critical_violation_count").cast("bigint").alias("critical_citations"))
            .withColumn("critical_rate_pct", F.col("critical_citations") / F.col("visits") * 100.0))


def inspection_type_summary(fact: DataFrame) -> DataFrame:
    """Visits, scored visits, mean score, violation share and critical
    citations per inspection type."""
    return (fact.groupBy("inspection_type")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count("score").alias("scored_visits"),
                 F.avg("score").alias("avg_score"),
                 (F.count_if(F.col("has_violation")) / F.count(F.lit(1))).alias("violation_share"),
                 F.sum("critical_violation_count").cast("bigint").alias("critical_citations")))


def score_distribution(visits: DataFrame, width: int = 10) -> DataFrame:
    """Histogram of scores in buckets of ``width`` points per borough, with
    each bucket's share of the borough's scored visits."""
    bucket = (F.floor(F.col("score") / width) * width).cast("bigint")
    counts = scored(visits).groupBy("boro", bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("visits"))
    per_boro = Window.partitionBy("boro")
    return counts.withColumn("share", F.col("visits") / F.sum("visits").over(per_boro))


def zipcode_summary(visits: DataFrame, min_visits: int = 20) -> DataFrame:
    """Mean score and grade A share per zip code with enough scored visits,
    worst first."""
    from gradeline.operators.reports import area_summary
    return area_summary(visits, "zipcode", min_visits).select(
        "zipcode", "avg_score", "total_inspections", "grade_A_pct")


def year_over_year(visits: DataFrame, boroughs: Sequence[str] = BOROUGHS) -> DataFrame:
    """Yearly mean score per borough with the previous calendar year's mean
    and the change (null when that year has no visits)."""
    yearly = (scored(visits).where(F.col("boro").isin(list(boroughs)))
              .groupBy("boro", F.year("inspection_date").alias("year"))
              .agg(F.count(F.lit(1)).alias("visits"), F.avg("score").alias("avg_score")))
    w = Window.partitionBy("boro").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("avg_score").over(w))
    return (yearly.withColumn("prev_avg_score", prev)
            .withColumn("change", F.col("avg_score") - F.col("prev_avg_score")))


def top_restaurants_by_borough(visits: DataFrame, min_visits: int = 3, top_n: int = 10,
                               boroughs: Sequence[str] = BOROUGHS) -> DataFrame:
    """The ``top_n`` worst-scoring restaurants in each borough among those with
    at least ``min_visits`` scored visits.

    The ``row_number() <= top_n`` filter lets Spark keep only the best
    ``top_n`` rows per borough in each task before the shuffle.
    """
    kept = scored(visits).where(F.col("boro").isin(list(boroughs)))
    for c in ("camis", "dba", "cuisine_description"):
        kept = kept.where(F.col(c).isNotNull())
    per_restaurant = (kept.groupBy("camis", "dba", "boro", "cuisine_description")
                      .agg(F.avg("score").alias("_mean"), F.count(F.lit(1)).alias("inspection_count"),
                           F.max("score").alias("max_score"))
                      .where(F.col("inspection_count") >= min_visits))
    w = Window.partitionBy("boro").orderBy(F.col("_mean").desc(), F.col("camis").asc())
    return (per_restaurant.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top_n)
            .select("boro", "rank", "camis", "dba", round_half_even(F.col("_mean"), 2).alias("avg_score"),
                    "inspection_count", "max_score"))


def grade_mix_by_month(fact: DataFrame) -> DataFrame:
    """Monthly counts and A share among visits graded exactly A, B or C."""
    graded = fact.where(F.col("grade").isin("A", "B", "C"))
    return (graded.groupBy(_year_month().alias("year_month"))
            .agg(F.count(F.lit(1)).alias("graded_visits"),
                 F.count_if(F.col("grade") == "A").alias("a_count"),
                 F.count_if(F.col("grade") == "B").alias("b_count"),
                 F.count_if(F.col("grade") == "C").alias("c_count"))
            .withColumn("a_share", F.col("a_count") / F.col("graded_visits"))
            .orderBy("year_month"))


def violation_code_ranking(silver: DataFrame) -> DataFrame:
    """Citations, visits, restaurants and critical citations per violation code,
    ranked by citations (ties by code).

    Distinct visits and restaurants come from a three-level aggregation
    (code+visit, code+restaurant, code) rather than distinct aggregates, so
    every level reduces rows before its shuffle.
    """
    rows = silver.where(F.col("violation_code").isNotNull() & F.col("inspection_date").isNotNull())
    per_visit = (rows.groupBy("violation_code", "camis", "inspection_date", "inspection_type")
                 .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("critical_flag") == "Critical").alias("_c")))
    full_key = F.col("camis").isNotNull() & F.col("inspection_type").isNotNull()
    per_restaurant = (per_visit.groupBy("violation_code", "camis")
                      .agg(F.sum("_n").alias("_n"), F.sum("_c").alias("_c"), F.count_if(full_key).alias("_v")))
    per_code = (per_restaurant.groupBy("violation_code")
                .agg(F.sum("_n").cast("bigint").alias("citations"),
                     F.sum("_v").cast("bigint").alias("visits"),
                     F.count("camis").alias("restaurants"),
                     F.sum("_c").cast("bigint").alias("critical_citations")))
    ranked = number_rows(per_code, [F.col("citations").desc(), F.col("violation_code").asc()], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def borough_monthly_trend(visits: DataFrame, min_visits: int = 10, boroughs: Sequence[str] = BOROUGHS) -> DataFrame:
    """Monthly mean score per borough with a twelve-row rolling mean computed
    over that borough's own kept months."""
    monthly = (scored(visits).where(F.col("boro").isin(list(boroughs)))
               .groupBy("boro", _year_month().alias("year_month"))
               .agg(F.avg("score").alias("avg_score"), F.count(F.lit(1)).alias("inspection_count"))
               .where(F.col("inspection_count") >= min_visits))
    return monthly.withColumn("rolling_avg", rolling_mean("avg_score", "year_month", partition=["boro"]))


def approx_score_quantiles(visits: DataFrame, key: str = "boro", accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile scores per ``key``.

    ``percentile_approx`` keeps a bounded summary per group and task; with
    ``accuracy`` 10000 a returned value's rank is within n/10000 of exact.
    """
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return (scored(visits).groupBy(key)
            .agg(F.count(F.lit(1)).alias("visits"), q.alias("_q"))
            .select(key, "visits", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]))


def approx_distinct_by(df: DataFrame, key: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null ``value`` per non-null ``key`` (HyperLogLog++)."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.approx_count_distinct(value, rsd).cast("double").alias("approx")))


def frequent_items(df: DataFrame, column: str, support: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Values of ``column`` that hold at least ``support`` of its non-null rows,
    with estimated counts, from one pass with a bounded sketch.

    The sketch tracks ``5 / error`` values, so estimates are off by less than
    ``error`` of all rows. Values are reported from ``support - error``, which
    keeps every value at or above ``support``.
    """
    least = support - error
    top = F.expr(f"approx_top_k(`{column}`, {math.ceil(1 / least)}, {math.ceil(5 / error)})")
    return (df.where(F.col(column).isNotNull()).agg(F.count(F.lit(1)).alias("_total"), top.alias("_top"))
            .select("_total", F.inline("_top"))
            .where(F.col("count") >= least * F.col("_total"))
            .select(F.col("item").alias(column), F.col("count").cast("bigint").alias("est_count")))


# Score bands of the letter grades: A for 0-13 points, B for 14-27, C for 28 or more.
GRADE_BANDS = (("A", 0, 13), ("B", 14, 27), ("C", 28, None))


def grade_score_consistency(fact: DataFrame, key: str = "inspection_type") -> DataFrame:
    """Graded visits (A, B or C, with a score) per ``key``, and how many carry
    a grade outside the score band of that grade."""
    in_band = None
    for grade, low, high in GRADE_BANDS:
        cond = (F.col("grade") == grade) & (F.col("score") >= low)
        if high is not None:
            cond = cond & (F.col("score") <= high)
        in_band = cond if in_band is None else in_band | cond
    graded = fact.where(F.col("grade").isin(*[g for g, _, _ in GRADE_BANDS]) & F.col("score").isNotNull())
    return (graded.groupBy(key)
            .agg(F.count(F.lit(1)).alias("graded_visits"), F.count_if(~in_band).alias("inconsistent_visits"))
            .withColumn("inconsistent_share", F.col("inconsistent_visits") / F.col("graded_visits")))


def score_trends(visits: DataFrame, levels: Mapping[str, tuple[str, int]]) -> DataFrame:
    """Mean score of each member of each level, and how fast its scores rise.

    ``levels`` maps a level to the column that names its members and to the
    fewest scored visits a member needs. ``points_per_year`` is the slope of the
    least-squares line of score over the visit's day, null if all visits fall on
    one day. The line follows from five sums. They are taken per restaurant
    first, whose few rows then count for every level, and are whole numbers, so
    the order of adding does not matter.
    """
    day, score = F.unix_date(F.to_date("inspection_date")), F.col("score")
    sums = {"n": F.lit(1), "x": day, "y": score, "xx": day * day, "xy": day * score}
    columns = sorted({column for column, _ in levels.values()})
    places = visits.where(score.isNotNull()).groupBy(*columns).agg(
        *[F.sum(value.cast("decimal(20,0)")).alias(name) for name, value in sums.items()])
    members = F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"), F.col(column).alias("member"), F.lit(fewest).alias("fewest"))
        for level, (column, fewest) in levels.items()]))
    total = (places.select(members.alias("_m"), *sums).where("_m.member is not null").groupBy("_m")
             .agg(*[F.sum(name).alias(name) for name in sums]).where("n >= _m.fewest"))
    n, x, y, xx, xy = map(F.col, sums)
    slope = F.try_divide((n * xy - x * y).cast("double"), (n * xx - x * x).cast("double"))
    return total.select("_m.level", "_m.member", n.cast("long").alias("visits"),
                        (y.cast("double") / n.cast("double")).alias("avg_score"),
                        round_half_even(slope * 365, 6).alias("points_per_year"))


def co_cited_codes(citations: DataFrame, visit: Sequence[str]) -> DataFrame:
    """Pairs of violation codes cited on the same visit, with their lift.

    Lift is how much more often both occur together than chance would give.
    Visits that cite the same set of codes are counted first, and pairs are
    formed once per set. A set holds each code once, so it is never longer than
    the list of codes.
    """
    complete = citations.dropna(subset=[*visit, "violation_code"])
    sets = (complete.groupBy(*visit).agg(F.array_sort(F.collect_set("violation_code")).alias("_codes"))
            .groupBy("_codes").agg(F.count(F.lit(1)).alias("_visits")))
    single = (sets.select(F.explode("_codes").alias("code"), "_visits")
              .groupBy("code").agg(F.sum("_visits").alias("visits")))
    later = F.slice("_codes", F.col("_at") + 2, F.size("_codes"))
    pairs = (sets.select("_codes", "_visits", F.posexplode("_codes").alias("_at", "code_a"))
             .select("code_a", F.explode(later).alias("code_b"), "_visits")
             .groupBy("code_a", "code_b").agg(F.sum("_visits").alias("visits_both")))
    of = lambda side: single.select(F.col("code").alias(f"code_{side}"), F.col("visits").alias(f"visits_{side}"))
    n = sets.agg(F.sum("_visits")).scalar()
    return pairs.join(of("a"), "code_a").join(of("b"), "code_b").select(
        "code_a", "code_b", "visits_a", "visits_b", "visits_both",
        (F.col("visits_both").cast("double") * n / (F.col("visits_a").cast("double") * F.col("visits_b"))).alias("lift"))
