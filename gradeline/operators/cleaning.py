"""Cleaning rules that turn raw citation text into the typed Silver table.

Every rule is a column expression, so the whole cleaning step is one
projection; only deduplication stores and shuffles rows. Rules whose column is
absent are skipped and unknown columns pass through unchanged.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gradeline.functions import (
    na_to_null,
    normalise_name,
    null_tokens,
    parse_integral,
    parse_timestamp,
    strip,
    title_words,
)
from gradeline.operators.hashes import MOST_HASHES as MOST_REPEATED
from gradeline.operators.hashes import split_copies, with_hash
from gradeline.sources.tables import WorkTables

# Region columns the source API appends outside its documented schema.
COMPUTED_REGION_COLUMNS = (
    "computed_region_f5dn_yrer",
    "computed_region_yeji_bk3q",
    "computed_region_sbqj_enih",
    "computed_region_92fq_4b7q",
)

# Silver column order; row_id is the download position used as tie-break.
SILVER_COLUMNS = (
    "row_id", "camis", "dba", "boro", "building", "street", "zipcode", "phone",
    "cuisine_description", "inspection_date", "action", "violation_code",
    "violation_description", "critical_flag", "score", "grade", "grade_date",
    "record_date", "inspection_type", "latitude", "longitude", "community_board",
    "council_district", "census_tract", "bin", "bbl", "nta", "location",
)

DATE_COLUMNS = ("inspection_date", "grade_date", "record_date")

# Date that marks "not yet inspected"; an inspection_date on this day is nulled.
PLACEHOLDER_DATE = _dt.date(1900, 1, 1)

# Borough values (after strip and upper-case) that mean "unknown borough".
BOROUGH_UNKNOWN_TOKENS = ("0", "0.0", "NAN", "NONE", "")
UNKNOWN_BOROUGH = "UNKNOWN"
# Name and cuisine values (after strip) that mean "missing".
NAME_NULL_TOKENS = ("", "NAN", "None", "nan")
# Zip code values (after strip) that mean "missing".
ZIPCODE_NULL_TOKENS = ("0", "0.0", "N/A", "n/a", "", "NAN", "nan", "None")


def normalise_columns(df: DataFrame) -> DataFrame:
    """Rename columns to normalised snake_case; fail on empty or clashing names."""
    names = [normalise_name(c) for c in df.columns]
    if any(not n for n in names):
        raise ValueError(f"a column name normalises to nothing: {df.columns}")
    if len(set(names)) != len(names):
        raise ValueError(f"column names clash after normalising: {names}")
    return df.toDF(*names)


def drop_computed_columns(df: DataFrame, names: Sequence[str] = COMPUTED_REGION_COLUMNS) -> DataFrame:
    """Drop the API's computed region columns; absent names are ignored."""
    return df.drop(*names)


def apply_na_tokens(df: DataFrame) -> DataFrame:
    """Turn every text value equal to an NA token into null (other types pass)."""
    return df.select([
        na_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def clean_inspection_date(c: Column) -> Column:
    parsed = parse_timestamp(c)
    return F.when(F.to_date(parsed) != F.lit(PLACEHOLDER_DATE), parsed)


def clean_borough(c: Column) -> Column:
    u = F.upper(strip(c))
    return F.when(u.isNull() | u.isin(list(BOROUGH_UNKNOWN_TOKENS)), F.lit(UNKNOWN_BOROUGH)).otherwise(u)


def clean_name(c: Column) -> Column:
    return null_tokens(strip(c), NAME_NULL_TOKENS)


def clean_zipcode(c: Column) -> Column:
    return null_tokens(strip(c), ZIPCODE_NULL_TOKENS)


def clean_flag(c: Column) -> Column:
    return title_words(strip(c))


# Value rule per column, applied after the NA-token rule.
VALUE_RULES: dict[str, Callable[[Column], Column]] = {
    "inspection_date": clean_inspection_date,
    "grade_date": parse_timestamp,
    "record_date": parse_timestamp,
    "score": parse_integral,
    "boro": clean_borough,
    "dba": clean_name,
    "cuisine_description": clean_name,
    "zipcode": clean_zipcode,
    "critical_flag": clean_flag,
}


def apply_value_rules(df: DataFrame) -> DataFrame:
    """Apply every value rule whose column is present, in one projection."""
    return df.select([
        VALUE_RULES[c](F.col(c)).alias(c) if c in VALUE_RULES else F.col(c)
        for c in df.columns
    ])


def clean_citations(raw: DataFrame) -> DataFrame:
    """Raw citations -> cleaned, typed rows, before deduplication."""
    df = drop_computed_columns(normalise_columns(raw))
    return apply_value_rules(apply_na_tokens(df))


def deduplicate(df: DataFrame, order_cols: Sequence[str] = ("row_id",), most_repeated: int = MOST_REPEATED) -> DataFrame:
    """Keep one row per group of rows equal in every column but ``order_cols``:
    the one with the smallest ``order_cols`` (compared in sequence).

    Few rows have copies, and only those must meet to be compared. So the rows
    are stored with a hash of their values, the hashes are counted, and rows
    whose hash is unique pass as they are. ``most_repeated`` bounds the memory
    that repeated hashes take; with 0, all rows are compared.
    """
    values = [c for c in df.columns if c not in order_cols]
    rows = WorkTables(df.sparkSession, "deduplicate").store(with_hash(df, values), "rows")
    unique, copied = split_copies(rows, most_repeated)
    return unique.select(*order_cols, *values).unionByName(_first_of_equals(copied, order_cols, values))


def _first_of_equals(df: DataFrame, order_cols: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The first of each group of rows with equal ``values``.

    Expressed as an aggregation so each task collapses its own copies before
    the shuffle; a value repeated millions of times costs one row per task.
    """
    if len(order_cols) == 1:
        kept = df.groupBy(*values).agg(F.min(order_cols[0]).alias(order_cols[0]))
    else:
        first = F.min(F.struct(*order_cols)).alias("_first")
        kept = df.groupBy(*values).agg(first).select(*values, *[F.col("_first")[c].alias(c) for c in order_cols])
    return kept.select(*order_cols, *values)


def silver_order(df: DataFrame, leading: Sequence[str] = ()) -> DataFrame:
    """Select Silver columns in their documented order; extra columns follow."""
    known = [c for c in (*leading, *SILVER_COLUMNS) if c in df.columns]
    extra = [c for c in df.columns if c not in known]
    return df.select(*known, *extra)


def build_silver(raw: DataFrame) -> DataFrame:
    """Clean raw citations and remove rows that became identical."""
    return silver_order(deduplicate(clean_citations(raw)))
