"""Validation, profiling and audit operators.

Each returns a small table of checks or metrics computed with one or two
aggregations over the data; nothing is collected to the driver except where
a caller explicitly asks to fail on a check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from gradeline.functions import na_to_null, percent, reads_as_zero, round_half_even, strip
from gradeline.operators import cleaning
from gradeline.operators.hashes import split_copies, with_hash
from gradeline.operators.modelling import VISIT_KEY
from gradeline.sources.tables import WorkTables

# Columns every raw citation table must carry.
REQUIRED_RAW_COLUMNS = ("camis", "dba", "boro", "inspection_date", "score", "grade")

_CHECK_SCHEMA = StructType([
    StructField("check", StringType(), False),
    StructField("passed", BooleanType(), False),
    StructField("detail", StringType(), False),
])


def raw_contract(df: DataFrame, required: Sequence[str] = REQUIRED_RAW_COLUMNS,
                 ignore: Sequence[str] = ("row_id",)) -> DataFrame:
    """Checks ``has_rows``, ``has_columns`` and ``required_columns`` as rows of
    (check, passed, detail). Values are never inspected; only whether a row
    exists and which columns are present."""
    spark = df.sparkSession
    missing = [c for c in required if c not in df.columns]
    has_columns = any(c not in ignore for c in df.columns)
    schema_checks = spark.createDataFrame(
        [("has_columns", has_columns, ""), ("required_columns", not missing, ",".join(missing))],
        _CHECK_SCHEMA,
    )
    has_rows = (df.select(F.lit(1).alias("_one")).limit(1)
                .agg((F.count(F.lit(1)) > 0).alias("passed"))
                .select(F.lit("has_rows").alias("check"), "passed", F.lit("").alias("detail")))
    return has_rows.unionByName(schema_checks)


def require_raw_contract(df: DataFrame, required: Sequence[str] = REQUIRED_RAW_COLUMNS) -> None:
    """Raise ValueError naming every failed check (and every missing column)."""
    failed = [r for r in raw_contract(df, required).collect() if not r["passed"]]
    if failed:
        raise ValueError("raw table fails its contract: " + "; ".join(
            f"{r['check']}" + (f" (missing: {r['detail']})" if r["detail"] else "") for r in failed))


# Profile metrics in report order, with what each one counts.
PROFILE_METRICS = (
    ("row_count", "Rows in the raw table"),
    ("column_count", "Columns in the raw table"),
    ("null_score_count", "Rows with a missing score"),
    ("null_grade_count", "Rows with a missing grade"),
    ("null_grade_date_count", "Rows with a missing grade date"),
    ("null_violation_code_count", "Rows with a missing violation code"),
    ("null_violation_description_count", "Rows with a missing violation description"),
    ("null_cuisine_description_count", "Rows with a missing cuisine"),
    ("null_zipcode_count", "Rows with a missing zip code"),
    ("placeholder_inspection_date_count", "Rows whose inspection date is the 1900-01-01 placeholder"),
    ("invalid_boro_zero_count", "Rows whose borough reads as the number zero"),
    ("distinct_cuisine_count", "Distinct non-null cuisine values"),
    ("duplicate_row_count", "Rows repeating an earlier row in every column"),
)

_PROFILED_NULLS = ("score", "grade", "grade_date", "violation_code", "violation_description",
                   "cuisine_description", "zipcode")
PLACEHOLDER_ISO_PREFIX = "^1900-01-01"
PLACEHOLDER_US = "^0?1/0?1/1900"


def raw_profile(raw: DataFrame, exclude: Sequence[str] = ("row_id",)) -> DataFrame:
    """Thirteen counts over a raw table, as (metric, value, status, description).

    Values equal to an NA token count as missing. Repeated rows are found by
    grouping on every column, but only rows that share their hash with another
    row are grouped; all other counts take one pass without a shuffle of rows.
    """
    cols = [c for c in raw.columns if c not in exclude]
    df = cleaning.apply_na_tokens(raw.select(*cols))
    _, copied = split_copies(with_hash(df, cols))
    repeats = (copied.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
               .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("duplicate_row_count")))
    date = strip(F.col("inspection_date"))
    values = {
        "row_count": F.count(F.lit(1)),
        "column_count": F.lit(len(cols)),
        **{f"null_{c}_count": F.count_if(F.col(c).isNull()) for c in _PROFILED_NULLS},
        "placeholder_inspection_date_count": F.count_if(date.rlike(PLACEHOLDER_ISO_PREFIX) | date.rlike(PLACEHOLDER_US)),
        "invalid_boro_zero_count": F.count_if(reads_as_zero(F.col("boro"))),
        "distinct_cuisine_count": F.count_distinct(F.col("cuisine_description")),
    }
    one_row = df.agg(*[v.cast("bigint").alias(k) for k, v in values.items()]).crossJoin(repeats)
    return unpivot_metrics(one_row, PROFILE_METRICS)


def unpivot_metrics(one_row: DataFrame, metrics: Sequence[tuple[str, str]]) -> DataFrame:
    """Turn a one-row table of counts into (metric, value, status, description) rows."""
    rows = F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(m).alias("metric"), F.col(m).cast("string").alias("value"),
                 F.lit(d).alias("description"))
        for i, (m, d) in enumerate(metrics)
    ])
    return (one_row.select(F.inline(rows))
            .orderBy("pos")
            .select("metric", "value", F.lit("computed").alias("status"), "description"))


def null_summary(df: DataFrame) -> DataFrame:
    """Null count and percentage (1 decimal) of each column that has nulls."""
    total = F.count(F.lit(1))
    aggs = [total.alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(df.columns)]
    one_row = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(f"_{i}").alias("null_count"))
        for i, c in enumerate(df.columns)
    ])
    return (one_row.select(F.col("_rows"), F.inline(rows))
            .where(F.col("null_count") > 0)
            .orderBy("pos")
            .select("column_name", "null_count",
                    round_half_even(percent(F.col("null_count"), F.col("_rows")), 1).alias("null_pct")))


def _rule_rows(one_row: DataFrame, metrics: Sequence[tuple[str, str]]) -> DataFrame:
    rows = F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(r).alias("rule"), F.lit(m).alias("metric"),
                 F.col(f"{r}.{m}").cast("bigint").alias("value"))
        for i, (r, m) in enumerate(metrics)
    ])
    return one_row.select(F.inline(rows))


CLEANING_AUDIT_METRICS = (
    ("parse_dates", "unparseable_inspection_date"),
    ("parse_dates", "unparseable_grade_date"),
    ("parse_dates", "unparseable_record_date"),
    ("parse_dates", "placeholder_nulled"),
    ("coerce_score", "non_null_before"),
    ("coerce_score", "non_null_after"),
    ("coerce_score", "lost"),
    ("clean_borough", "replaced_with_unknown"),
    ("clean_cuisine", "nulled"),
    ("clean_name", "nulled"),
    ("clean_zipcode", "nulled"),
    ("clean_flag", "distinct_values"),
    ("deduplicate", "rows_before"),
    ("deduplicate", "rows_after"),
    ("deduplicate", "rows_removed"),
)


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """What each Silver cleaning rule changed, as (rule, metric, value).

    Counts compare each value after the NA-token rule with the value after
    its cleaning rule, over all rows before deduplication.
    """
    before = cleaning.apply_na_tokens(cleaning.drop_computed_columns(cleaning.normalise_columns(raw)))
    after = cleaning.apply_value_rules(before)
    b = {c: F.col(f"b_{c}") for c in before.columns}
    a = {c: F.col(c) for c in after.columns}
    paired = before.select(*[F.col(c).alias(f"b_{c}") for c in before.columns],
                           *[cleaning.VALUE_RULES[c](F.col(c)).alias(c) if c in cleaning.VALUE_RULES
                             else F.col(c) for c in before.columns])

    def nulled(c: str) -> Column:
        return F.count_if(b[c].isNotNull() & a[c].isNull())

    parsed_date = cleaning.parse_timestamp(b["inspection_date"])
    boro = F.upper(strip(b["boro"]))
    rules = paired.agg(
        F.struct(*[F.count_if(b[c].isNotNull() & cleaning.parse_timestamp(b[c]).isNull()).alias(f"unparseable_{c}")
                   for c in cleaning.DATE_COLUMNS],
                 F.count_if(F.to_date(parsed_date) == F.lit(cleaning.PLACEHOLDER_DATE)).alias("placeholder_nulled"))
        .alias("parse_dates"),
        F.struct(F.count(b["score"]).alias("non_null_before"), F.count(a["score"]).alias("non_null_after"),
                 (F.count(b["score"]) - F.count(a["score"])).alias("lost")).alias("coerce_score"),
        F.struct(F.count_if(boro.isNull() | boro.isin(list(cleaning.BOROUGH_UNKNOWN_TOKENS)))
                 .alias("replaced_with_unknown")).alias("clean_borough"),
        F.struct(nulled("cuisine_description").alias("nulled")).alias("clean_cuisine"),
        F.struct(nulled("dba").alias("nulled")).alias("clean_name"),
        F.struct(nulled("zipcode").alias("nulled")).alias("clean_zipcode"),
        F.struct(F.count_distinct(a["critical_flag"]).alias("distinct_values")).alias("clean_flag"),
    )
    values = [c for c in after.columns if c != "row_id"]
    dedup = (after.groupBy(*values).agg(F.count(F.lit(1)).alias("_n"))
             .agg(F.struct(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows_before"),
                           F.count(F.lit(1)).alias("rows_after"),
                           (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).alias("rows_removed"))
                  .alias("deduplicate")))
    rule_metrics = [m for m in CLEANING_AUDIT_METRICS if m[0] != "deduplicate"]
    dedup_metrics = [m for m in CLEANING_AUDIT_METRICS if m[0] == "deduplicate"]
    offset = len(rule_metrics)
    out = _rule_rows(rules, rule_metrics).unionByName(
        _rule_rows(dedup, dedup_metrics).withColumn("pos", F.col("pos") + offset))
    return out.orderBy("pos").select("rule", "metric", "value")


# Reasons a raw citation cannot become part of a visit, in report order.
QUARANTINE_REASONS = ("missing_camis", "bad_inspection_date", "placeholder_date",
                      "missing_inspection_type", "bad_score")


def quarantine_rejects(raw: DataFrame) -> DataFrame:
    """Raw citations that lose their visit key or score during cleaning.

    One row per such citation with ``reasons`` (in QUARANTINE_REASONS order)
    and the raw text of the key and score columns.
    """
    na = {c: na_to_null(F.col(c)) for c in ("camis", "inspection_date", "inspection_type", "score")}
    parsed = cleaning.parse_timestamp(na["inspection_date"])
    conditions = {
        "missing_camis": na["camis"].isNull(),
        "bad_inspection_date": na["inspection_date"].isNotNull() & parsed.isNull(),
        "placeholder_date": F.coalesce(F.to_date(parsed) == F.lit(cleaning.PLACEHOLDER_DATE), F.lit(False)),
        "missing_inspection_type": na["inspection_type"].isNull(),
        "bad_score": na["score"].isNotNull() & cleaning.parse_integral(na["score"]).isNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(conditions[r], F.lit(r)) for r in QUARANTINE_REASONS]))
    return (raw.select("row_id", reasons.alias("reasons"), "camis", "inspection_date", "inspection_type", "score")
            .where(F.size("reasons") > 0))


def _with_cleaned_hash(raw: DataFrame) -> DataFrame:
    """Add ``_hash``, which is equal for rows that cleaning makes equal."""
    whole = raw.withColumn("_raw", F.struct(*raw.columns))
    cleaned = cleaning.apply_value_rules(cleaning.apply_na_tokens(cleaning.drop_computed_columns(whole)))
    return with_hash(cleaned, [c for c in cleaned.columns if c not in ("row_id", "_raw")]).select("_raw.*", "_hash")


def near_duplicate_groups(raw: DataFrame) -> DataFrame:
    """Silver rows that absorbed raw rows which differ only before cleaning.

    Only rows that share the hash of their cleaned values with another row are
    compared. They are first grouped on their raw content (copies collapse
    within each task), the cleaned values are derived from that content, and
    the distinct contents are then grouped on the cleaned values.
    """
    raw_cols = [c for c in raw.columns if c != "row_id"]
    tables = WorkTables(raw.sparkSession, "near-duplicates")
    _, copied = split_copies(tables.store(_with_cleaned_hash(raw), "rows"))
    variants = copied.groupBy(*raw_cols).agg(F.min("row_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    renamed = variants.withColumnRenamed("_first", "row_id")
    cleaned = cleaning.apply_value_rules(cleaning.apply_na_tokens(cleaning.drop_computed_columns(renamed)))
    values = [c for c in cleaned.columns if c not in ("row_id", "_n")]
    return (cleaned.groupBy(*values)
            .agg(F.min("row_id").alias("kept_row_id"), F.sum("_n").cast("bigint").alias("merged_rows"),
                 F.count(F.lit(1)).alias("raw_variants"))
            .where(F.col("raw_variants") >= 2)
            .select("kept_row_id", "merged_rows", "raw_variants"))


def hot_keys(raw: DataFrame, key: str = "camis", top_n: int = 20,
             visit_parts: Sequence[str] = ("inspection_date", "inspection_type")) -> DataFrame:
    """The ``top_n`` values of ``key`` holding the most rows, with their share
    of all rows and their number of distinct visits (null key is one group).

    Rows are first reduced to one row per (key, visit) with partial
    aggregation, so the hot key itself never travels as raw rows.
    """
    per_visit = raw.groupBy(key, *visit_parts).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_visit.groupBy(key).agg(F.sum("_n").alias("citation_rows"), F.count(F.lit(1)).alias("visits"))
    total = raw.agg(F.count(F.lit(1)))
    top = per_key.orderBy(F.col("citation_rows").desc(), F.col(key).asc_nulls_last()).limit(top_n)
    return (top.select(F.row_number().over(_rank_window(key)).cast("int").alias("rank"), key,
                F.col("citation_rows").cast("bigint").alias("citation_rows"),
                (F.col("citation_rows") / total.scalar()).alias("share"),
                F.col("visits").cast("bigint").alias("visits")))


def _rank_window(key: str) -> Window:
    return Window.orderBy(F.col("citation_rows").desc(), F.col(key).asc_nulls_last())


def approx_distincts(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values of each column, in one pass.

    Rows are unpivoted to (column_name, value) pairs and each column keeps
    one HyperLogLog++ sketch (relative standard deviation ``rsd``), merged
    from partial sketches per task; memory grows with the number of
    columns, not rows.
    """
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])))
    estimates = pairs.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).cast("double")
                                                 .alias("approx_distinct"))
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return estimates.orderBy(order)


def _sum_as_text(df: DataFrame, table: str, metrics: dict[str, Column]) -> DataFrame:
    one_row = df.agg(*[v.alias(k) for k, v in metrics.items()])
    rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(k).alias("metric"),
                              F.col(k).cast("string").alias("value")) for k in metrics])
    return one_row.select(F.inline(rows))


def model_audit(silver: DataFrame, fact: DataFrame, restaurants: DataFrame, cuisines: DataFrame,
                dates: DataFrame, trend: DataFrame) -> DataFrame:
    """Sizes and date ranges of the Gold tables and the Silver rows that could
    not become visits, as (table_name, metric, value-as-text)."""
    rows = F.count(F.lit(1))
    date = F.col("inspection_date")
    parts = [
        _sum_as_text(silver, "silver", {
            "rows": rows,
            "null_inspection_date": F.count_if(date.isNull()),
            "null_inspection_type": F.count_if(date.isNotNull() & F.col("inspection_type").isNull()),
            "null_camis": F.count_if(date.isNotNull() & F.col("inspection_type").isNotNull()
                                     & F.col("camis").isNull()),
        }),
        _sum_as_text(fact, "fact_inspections", {"rows": rows, "visits_without_violation":
                                                F.count_if(~F.col("has_violation"))}),
        _sum_as_text(restaurants, "dim_restaurant", {"rows": rows}),
        _sum_as_text(cuisines, "dim_cuisine", {"rows": rows}),
        _sum_as_text(dates, "dim_date", {"rows": rows,
                                         "first_date": F.date_format(F.min(date), "yyyy-MM-dd"),
                                         "last_date": F.date_format(F.max(date), "yyyy-MM-dd")}),
        _sum_as_text(trend, "monthly_trend", {"rows": rows, "first_month": F.min("year_month"),
                                              "last_month": F.max("year_month")}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows that share their key with another row (one value: the count)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations")))


def _orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Rows of ``child`` whose non-null ``key`` has no match in ``parent``."""
    return (child.where(F.col(key).isNotNull()).select(key)
            .join(parent.select(key), on=key, how="left_anti")
            .agg(F.count(F.lit(1)).alias("violations")))


def gold_key_check(fact: DataFrame, restaurants: DataFrame, cuisines: DataFrame, dates: DataFrame) -> DataFrame:
    """Key uniqueness and foreign-key coverage across the Gold tables, as
    (check, violations, passed)."""
    cuisine_dups = _duplicate_rows(cuisines, ["cuisine_id"]).unionByName(
        _duplicate_rows(cuisines, ["cuisine_description"])).agg(F.sum("violations").alias("violations"))
    checks = [
        ("fact_key_unique", _duplicate_rows(fact, ["camis", "inspection_date", "inspection_type"])),
        ("restaurant_key_unique", _duplicate_rows(restaurants, ["camis"])),
        ("cuisine_key_unique", cuisine_dups),
        ("date_key_unique", _duplicate_rows(dates, ["inspection_date"])),
        ("fact_restaurant_fk", _orphans(fact, restaurants, "camis")),
        ("fact_date_fk", _orphans(fact, dates, "inspection_date")),
        ("restaurant_cuisine_fk", _orphans(restaurants, cuisines, "cuisine_description")),
    ]
    out = None
    for i, (name, df) in enumerate(checks):
        row = df.select(F.lit(i).alias("pos"), F.lit(name).alias("check"),
                        F.col("violations").cast("bigint").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return (out.orderBy("pos")
            .select("check", "violations", (F.col("violations") == 0).alias("passed")))


def typed_profile(typed: DataFrame) -> DataFrame:
    """Type, counts and number range of each column of flat, typed rows.

    Values are grouped by column and value before they are counted, so no task
    holds all values of a column. Numbers are compared by value.
    """
    kinds = {f.name: f.dataType.simpleString() for f in typed.schema.fields}
    plain = [(F.col(c) + 0.0 if kind == "double" else F.col(c)).cast("string").alias(c) for c, kind in kinds.items()]
    values = typed.select(plain).unpivot([], list(kinds), "_column", "_value")
    numeric = F.col("_column").isin([c for c, kind in kinds.items() if kind in ("bigint", "double")])
    number = F.when(numeric, F.col("_value").try_cast("double"))
    counts = (values.groupBy("_column", "_value").agg(F.count(F.lit(1)).alias("_n"))
              .groupBy("_column").agg(
                  F.sum(F.when(F.col("_value").isNotNull(), F.col("_n"))).alias("value_count"),
                  F.sum(F.when(F.col("_value").isNull(), F.col("_n"))).alias("null_count"),
                  F.count("_value").alias("distinct_count"),
                  F.min(number).alias("min_number"), F.max(number).alias("max_number")))
    columns = typed.sparkSession.createDataFrame(list(kinds.items()), "column_name string, inferred_type string")
    filled = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("value_count", "null_count", "distinct_count")]
    return (columns.join(counts, F.col("column_name") == F.col("_column"), "left")
            .select("column_name", "inferred_type", *filled, "min_number", "max_number"))


def citation_lineage(cleaned: DataFrame) -> DataFrame:
    """The Silver row and the visit that hold each raw citation.

    ``cleaned`` are cleaned citations before deduplication. Copies share all
    values but ``row_id``, and Silver keeps the smallest. They are found by two
    hashes of the values. Only citations that have copies are looked up, so a
    citation repeated very often sends one small row to its copies, which stay
    spread over all tasks. ``missing_parts`` names the parts of the visit key
    that are null and keep a citation out of every visit.
    """
    values = [c for c in cleaned.columns if c != "row_id"]
    # Hashes skip nulls and tell 0.0 from -0.0, so the first are marked and the second made equal.
    present = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in values])
    point = F.struct("location.type", F.transform("location.coordinates", lambda x: x + F.lit(0.0)))
    hashed = [point if c == "location" else F.col(c) for c in values]
    keyed = cleaned.select("row_id", *VISIT_KEY, *[
        F.xxhash64(F.lit(salt), present, *hashed).alias(name) for salt, name in enumerate(("_a", "_b"))])
    copied = (keyed.groupBy("_a", "_b").agg(F.min("row_id").alias("_first"), F.count(F.lit(1)).alias("_copies"))
              .where("_copies > 1").drop("_copies"))
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in VISIT_KEY]), lambda part: part.isNotNull())
    traced = keyed.join(copied, ["_a", "_b"], "left").withColumn("missing_parts", missing)
    return traced.select(
        "row_id", F.coalesce("_first", "row_id").alias("silver_row_id"),
        *[F.when(F.size("missing_parts") == 0, F.col(c)).alias(c) for c in VISIT_KEY], "missing_parts")
