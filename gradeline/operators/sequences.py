"""Per-restaurant sequences: score history, critical streaks, visit gaps,
attribute versions, and the restaurant scorecard.

Visit-level sequences run as windows partitioned by restaurant over the
visit fact. A restaurant's visits are bounded by the calendar (one per
date and inspection type), however many citation rows it holds, because
citations were already rolled up to visits with partial aggregation.

Attribute versions run over Silver rows, where one restaurant can hold a
large share of all rows. There the sequence is cut into bounded buckets,
each bucket is scanned on its own, and bucket edges are stitched with a
small window over one summary row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeline.functions import latest_non_null
from gradeline.operators.hashes import split_by_keys
from gradeline.sources.tables import WorkTables


def score_history(fact: DataFrame) -> DataFrame:
    """Each scored visit with its position, the previous score, the change
    and the calendar days since the previous scored visit."""
    w = Window.partitionBy("camis").orderBy("inspection_date", "inspection_type")
    prev_date = F.lag("inspection_date").over(w)
    prev_score = F.lag("score").over(w)
    return (fact.where(F.col("score").isNotNull())
            .select("camis", "inspection_date", "inspection_type",
                    F.row_number().over(w).cast("int").alias("visit_no"),
                    "score",
                    prev_score.alias("previous_score"),
                    (F.col("score") - prev_score).alias("score_change"),
                    F.date_diff(F.to_date("inspection_date"), F.to_date(prev_date)).alias("days_since_previous")))


def critical_streaks(fact: DataFrame, min_streak: int = 2) -> DataFrame:
    """Restaurants with critical citations on ``min_streak`` or more
    consecutive visits, with their longest run (earliest wins ties).

    Runs are found as islands: within a restaurant, the difference between a
    visit's position among all visits and among its critical visits is
    constant along a run.
    """
    order = ["inspection_date", "inspection_type"]
    by_camis = Window.partitionBy("camis").orderBy(*order)
    by_flag = Window.partitionBy("camis", "_crit").orderBy(*order)
    flagged = (fact.select("camis", *order, (F.col("critical_violation_count") >= 1).alias("_crit"))
               .withColumn("_pos", F.row_number().over(by_camis))
               .withColumn("_island", F.col("_pos") - F.row_number().over(by_flag)))
    runs = (flagged.where("_crit").groupBy("camis", "_island")
            .agg(F.count(F.lit(1)).alias("_len"), F.min("_pos").alias("_start_pos"),
                 F.min_by("inspection_date", "_pos").alias("streak_start"),
                 F.max_by("inspection_date", "_pos").alias("streak_end")))
    longest = (runs.groupBy("camis")
               .agg(F.min_by(F.struct("_len", "streak_start", "streak_end"),
                             F.struct(-F.col("_len"), F.col("_start_pos"))).alias("_best"),
                    F.sum("_len").alias("critical_visits")))
    return (longest.where(F.col("_best._len") >= min_streak)
            .select("camis", F.col("_best._len").cast("int").alias("longest_streak"),
                    F.col("_best.streak_start").alias("streak_start"),
                    F.col("_best.streak_end").alias("streak_end"),
                    F.col("critical_visits").cast("bigint").alias("critical_visits")))


def visit_gaps(visits: DataFrame, group: str = "boro") -> DataFrame:
    """Days between a restaurant's consecutive distinct visit dates,
    summarised per ``group`` (the restaurant's current borough)."""
    days = visits.select("camis", group, F.to_date("inspection_date").alias("_day")).distinct()
    w = Window.partitionBy("camis").orderBy("_day")
    gaps = (days.withColumn("_gap", F.date_diff("_day", F.lag("_day").over(w)))
            .where(F.col("_gap").isNotNull()))
    return (gaps.groupBy(group)
            .agg(F.count_distinct("camis").alias("restaurants"), F.count(F.lit(1)).alias("gaps"),
                 F.avg("_gap").alias("mean_gap_days"), F.max("_gap").cast("int").alias("max_gap_days"),
                 F.min("_gap").cast("int").alias("min_gap_days")))


# Attributes whose changes define a restaurant version.
TRACKED_ATTRIBUTES = ("dba", "boro", "cuisine_description", "building", "street", "zipcode", "phone")


def attribute_history(silver: DataFrame, tracked: Sequence[str] = TRACKED_ATTRIBUTES,
                      bucket_rows: int = 1 << 20) -> DataFrame:
    """Every version of each restaurant's tracked attributes, with validity dates.

    Rows (non-null camis and record_date) are ordered by record_date, then
    row_id. A version starts at a restaurant's first row and wherever the
    tracked tuple differs from the previous row's (nulls equal).

    To keep a restaurant with a huge number of rows from becoming one task,
    rows are split into buckets of (camis, record_date, row_id div
    ``bucket_rows``); each bucket holds at most ``bucket_rows`` rows. Within a
    bucket a window compares neighbours; the first row of a bucket is compared
    with the last row of the previous bucket, in a window over one row per
    bucket. Tuples are compared by two hashes of their values; the values
    themselves are looked up for the rows that start a version.
    """
    tables = WorkTables(silver.sparkSession, "attribute-history")
    # Hashes skip nulls, so these are marked.
    present = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in tracked])
    tup = F.struct(*[F.xxhash64(F.lit(salt), present, *tracked).alias(name) for salt, name in enumerate(("a", "b"))])
    dated = (silver.where(F.col("camis").isNotNull() & F.col("record_date").isNotNull())
             .select("camis", "record_date", "row_id", tup.alias("_t"), *tracked))
    bucket = ["camis", "record_date", "_b"]
    in_bucket = Window.partitionBy(*bucket).orderBy("row_id")
    whole = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = dated.select("camis", "record_date", "row_id", "_t", F.floor(F.col("row_id") / bucket_rows).alias("_b"))
    local = rows.select("*", F.lag("_t").over(in_bucket).alias("_prev"), F.last("_t").over(whole).alias("_last"))
    head = F.col("_prev").isNull()
    edges = tables.store(local.where(head | (F.col("_prev") != F.col("_t"))), "edges")

    across = Window.partitionBy("camis").orderBy("record_date", "_b")
    heads = edges.where(head).withColumn("_prev", F.lag("_last").over(across))
    starts = edges.where(~head).unionByName(heads.where(head | (F.col("_prev") != F.col("_t"))))
    starts = tables.store(starts.select(*bucket, "row_id", "_t"), "starts")

    key = ["camis", "record_date", "row_id", "_t"]
    _, candidates = split_by_keys(dated, starts.select(*key))
    versions = tables.store(starts.join(candidates.dropDuplicates(key), key), "versions")
    return _number_versions(versions, bucket, tracked)


def _number_versions(starts: DataFrame, bucket: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Number version starts per restaurant and link each to the next one.

    Starts are numbered inside their buckets. A window over one row per bucket
    gives how many starts came before it and when the next bucket begins.
    """
    across = Window.partitionBy("camis").orderBy("record_date", "_b")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    buckets = starts.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_n")).select(
        *bucket, "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.lead("record_date").over(across).alias("_next"))
    place = F.row_number().over(Window.partitionBy(*bucket).orderBy("row_id"))
    valid_to = F.when(F.col("_place") < F.col("_n"), F.col("record_date")).otherwise(F.col("_next"))
    return starts.withColumn("_place", place).join(buckets, on=list(bucket)).select(
        "camis",
        (F.col("_before") + F.col("_place")).cast("int").alias("version_no"),
        F.col("record_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *tracked,
    )


def attribute_changes(silver: DataFrame, restaurants: DataFrame,
                      attributes: Sequence[str] = ("dba", "cuisine_description", "phone")) -> DataFrame:
    """Restaurants whose name, cuisine or phone took more than one value."""
    names = {"dba": "dba_values", "cuisine_description": "cuisine_values", "phone": "phone_values"}
    counts = (silver.where(F.col("camis").isNotNull()).groupBy("camis")
              .agg(*[F.count_distinct(a).alias(names.get(a, f"{a}_values")) for a in attributes]))
    changed = counts.where(" OR ".join(f"{names.get(a, a + '_values')} > 1" for a in attributes))
    return changed.join(restaurants.select("camis", F.col("dba").alias("current_dba")), "camis", "left")


def scorecard(restaurants: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per restaurant: current attributes, visit counts, mean and
    latest score, latest grade and its date, and critical citations.

    Latest means by inspection_date, then inspection_type, descending.
    Restaurants without visits get zero counts and null scores.
    """
    recency = F.struct("inspection_date", "inspection_type")
    graded = F.when(F.col("grade").isNotNull(), F.struct("grade", "inspection_date"))
    per = (fact.groupBy("camis")
           .agg(F.count(F.lit(1)).alias("visits"), F.count("score").alias("scored_visits"),
                F.avg("score").alias("avg_score"),
                latest_non_null(F.col("score"), recency).alias("latest_score"),
                latest_non_null(graded, recency).alias("_g"),
                F.sum("critical_violation_count").cast("bigint").alias("critical_citations")))
    joined = restaurants.select("camis", "dba", "boro", "cuisine_description").join(per, "camis", "left")
    return joined.select(
        "camis", "dba", "boro", "cuisine_description",
        F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
        F.coalesce("scored_visits", F.lit(0)).cast("bigint").alias("scored_visits"),
        "avg_score", "latest_score",
        F.col("_g.grade").alias("latest_grade"), F.col("_g.inspection_date").alias("latest_grade_date"),
        F.coalesce("critical_citations", F.lit(0)).cast("bigint").alias("critical_citations"))


def current_grades(card: DataFrame) -> DataFrame:
    """Restaurants per (borough, latest grade) and their share of the
    borough's graded restaurants."""
    counts = (card.where(F.col("latest_grade").isNotNull())
              .groupBy("boro", "latest_grade").agg(F.count(F.lit(1)).alias("restaurants")))
    return counts.withColumn("share", F.col("restaurants") / F.sum("restaurants").over(Window.partitionBy("boro")))


def stale_restaurants(restaurants: DataFrame, fact: DataFrame, max_age_days: int = 365, as_of=None) -> DataFrame:
    """Restaurants whose latest visit is more than ``max_age_days`` before
    ``as_of`` (the latest visit of all by default), or that have none; by borough."""
    day = F.to_date("inspection_date")
    today = F.lit(as_of) if as_of is not None else fact.agg(F.max(day)).scalar()
    latest = fact.groupBy("camis").agg(F.max(day).alias("last_visit"))
    return (restaurants.select("boro", "camis", "dba").join(latest, "camis", "left")
            .select("boro", "camis", "dba", "last_visit", F.date_diff(today, "last_visit").alias("days_since_visit"))
            .where(F.col("last_visit").isNull() | (F.col("days_since_visit") > max_age_days))
            .orderBy("boro"))


def repeat_codes(silver: DataFrame, fact: DataFrame, min_visits: int = 2) -> DataFrame:
    """Runs of ``min_visits`` or more consecutive visits of a restaurant that
    all cite the same violation code. Along a run, a visit's number and its
    place among the visits citing the code grow together."""
    visit = ["camis", "inspection_date", "inspection_type"]
    number = F.row_number().over(Window.partitionBy("camis").orderBy("inspection_date", "inspection_type"))
    cited = silver.where(F.col("violation_code").isNotNull()).select(*visit, "violation_code").distinct()
    place = F.row_number().over(Window.partitionBy("camis", "violation_code").orderBy("_no"))
    return (cited.join(fact.select(*visit, number.alias("_no")), visit)
            .withColumn("_run", F.col("_no") - place)
            .groupBy("camis", "violation_code", "_run")
            .agg(F.min("_no").cast("int").alias("first_visit_no"), F.count(F.lit(1)).cast("int").alias("run_length"),
                 F.min("inspection_date").alias("run_start"), F.max("inspection_date").alias("run_end"))
            .where(F.col("run_length") >= min_visits).drop("_run"))


CLOSED = ("Premises closed by inspector.", "Premises closed again.")
REOPENED = "Premises reopened."


def closure_episodes(fact: DataFrame) -> DataFrame:
    """Each time a restaurant was closed, when it reopened and how long that took.

    A restaurant starts open. A closing visit while it is open begins an episode
    and the next reopening ends it; closings in between belong to the episode,
    and a reopening while open means nothing. Only these two kinds of visit
    matter, so whether a restaurant is open follows from the one before. An
    episode without a reopening has null ``reopened_on`` and ``days_closed``.
    """
    in_time = Window.partitionBy("camis").orderBy("inspection_date", "inspection_type")
    closing = F.col("action").isin(*CLOSED)
    events = fact.where(closing | (F.col("action") == REOPENED)).select(
        "camis", "inspection_date", "inspection_type", "score", closing.alias("_closing"),
        F.coalesce(F.lag(closing).over(in_time), F.lit(False)).alias("_closed"))
    opens_episode = F.col("_closing") & ~F.col("_closed")
    day = F.to_date("inspection_date")
    episodes = (events.where(F.col("_closing") | F.col("_closed"))
                .withColumn("episode_no", F.count_if(opens_episode).over(in_time).cast("int"))
                .groupBy("camis", "episode_no")
                .agg(F.min(F.when(opens_episode, day)).alias("closed_on"),
                     F.max(F.when(~F.col("_closing"), day)).alias("reopened_on"),
                     F.count_if("_closing").alias("closings"),
                     F.max(F.when(opens_episode, F.col("score"))).alias("closing_score")))
    return episodes.select("camis", "episode_no", "closed_on", "reopened_on",
                           F.date_diff("reopened_on", "closed_on").alias("days_closed"), "closings", "closing_score")
