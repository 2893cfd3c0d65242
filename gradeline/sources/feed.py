"""The daily incremental feed: raw HTTP page fetches with JSON bodies.

A page is named by (increment_date, request_offset) and may be fetched
several times (retries, repeats). Its usable fetch is the earliest, by
fetched_at then page_id, with status 200 and a body that parses as a JSON
array. Each JSON object of that array becomes one raw citation row.

Each usable body is parsed once, on the executors; pages are independent, so
the work spreads over all tasks. Spark's own JSON functions judge the fetches,
but not the records: they turn numbers into doubles, which changes their text.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

PAGE_KEY = ("increment_date", "request_offset")
DELIVERY_ORDER = ("increment_date", "request_offset", "record_pos")
#: Pages whose records a task holds at once.
PAGES_AT_ONCE = 16

# The citation fields a feed record may carry, in table order.
FEED_FIELDS = (
    "camis", "dba", "boro", "building", "street", "zipcode", "phone", "cuisine_description",
    "inspection_date", "action", "violation_code", "violation_description", "critical_flag", "score",
    "grade", "grade_date", "record_date", "inspection_type", "latitude", "longitude", "community_board",
    "council_district", "census_tract", "bin", "bbl", "nta", "location",
)
LOCATION_TYPE = StructType([
    StructField("type", StringType(), True),
    StructField("coordinates", ArrayType(DoubleType(), True), True),
])
RECORD_SCHEMA = StructType(
    [StructField(f, StringType(), True) for f in FEED_FIELDS if f != "location"]
    + [StructField("location", LOCATION_TYPE, True)]
)
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
REQUIRED_FIELDS = ("camis", "dba", "boro", "inspection_date", "score", "grade")


def fetch_outcome(pages: DataFrame) -> DataFrame:
    """Add ``_outcome`` ('http_error', 'invalid_json', 'not_array', 'valid')
    and ``_records`` (array length of a valid body) to each fetch."""
    body = F.col("body")
    length = F.json_array_length(body)
    # Inside brackets, a body is one element exactly when all of it is one JSON value.
    values = F.from_json(F.concat(F.lit("["), body, F.lit("]")), ArrayType(StringType()), STRICT_JSON)
    outcome = (F.when(F.col("status") != 200, F.lit("http_error"))
               .when(F.coalesce(F.size(values), F.lit(0)) != 1, F.lit("invalid_json"))
               .when(length.isNull(), F.lit("not_array"))
               .otherwise(F.lit("valid")))
    return pages.withColumn("_outcome", outcome).withColumn("_records", length)


def _first_valid_window() -> Window:
    return Window.partitionBy(*PAGE_KEY).orderBy("fetched_at", "page_id")


def classify_fetches(pages: DataFrame) -> DataFrame:
    """One row per fetch with its outcome: 'http_error', 'invalid_json',
    'not_array', 'used' (the page's usable fetch) or 'repeat' (a later valid
    fetch of a page already read), the record count and a short-page flag.

    The window runs per page over its fetches, a handful of retries.
    """
    f = fetch_outcome(pages)
    valid = F.col("_outcome") == "valid"
    rank = F.row_number().over(Window.partitionBy(*PAGE_KEY, "_outcome").orderBy("fetched_at", "page_id"))
    outcome = F.when(valid & (rank == 1), F.lit("used")).when(valid, F.lit("repeat")).otherwise(F.col("_outcome"))
    counted = F.col("outcome").isin("used", "repeat")
    return (f.withColumn("outcome", outcome)
            .select("page_id", *PAGE_KEY, "outcome",
                    F.when(counted, F.col("_records")).cast("int").alias("record_count"),
                    F.when(F.col("outcome") == "used", F.col("_records") < F.col("page_size")).alias("short_page")))


def usable_fetches(pages: DataFrame) -> DataFrame:
    """The usable fetch of each page (pages without one are absent)."""
    f = fetch_outcome(pages).where(F.col("_outcome") == "valid")
    return (f.withColumn("_rank", F.row_number().over(_first_valid_window()))
            .where(F.col("_rank") == 1).drop("_rank", "_outcome"))


def pages_without_usable_fetch(pages: DataFrame) -> DataFrame:
    """Pages whose fetches all failed (HTTP error, bad JSON or not an array)."""
    return (fetch_outcome(pages).groupBy(*PAGE_KEY)
            .agg(F.count(F.lit(1)).alias("fetches"), F.count_if(F.col("_outcome") == "valid").alias("_valid"))
            .where(F.col("_valid") == 0).drop("_valid"))


class _Number(str):
    """The text of a JSON number."""


#: A number with more digits than this before or after its point stays as written.
MOST_DIGITS = 1_000


def _decimal(text: str) -> _Number:
    """A number with a point or an exponent as plain decimal text, every digit kept."""
    value = Decimal(text)
    return _Number(f"{value:f}" if -MOST_DIGITS < value.as_tuple().exponent < MOST_DIGITS else text)


def _as_text(value: object) -> str | None:
    """A field's value as text: strings as decoded, numbers as digits, nested values as JSON."""
    if value is None:
        return None
    if isinstance(value, str):
        # Half of a surrogate pair has no UTF-8 form and becomes a question mark.
        return value if value.isascii() else value.encode(errors="replace").decode()
    return _as_json(value)


def _as_json(value: object) -> str:
    if isinstance(value, dict):
        return "{" + ",".join(f"{_as_json(key)}:{_as_json(item)}" for key, item in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_as_json, value)) + "]"
    return value if isinstance(value, _Number) else json.dumps(_as_text(value) if isinstance(value, str) else value,
                                                               ensure_ascii=False)


def _as_point(value: object) -> dict | None:
    if not isinstance(value, dict):
        return None
    at = value.get("coordinates")
    return {"type": _as_text(value.get("type")), "coordinates": [
        float(x) if isinstance(x, _Number) else None for x in at] if isinstance(at, list) else None}


_POINT = pa.struct([("type", pa.string()), ("coordinates", pa.list_(pa.float64()))])
_RECORDS = ArrayType(StructType([
    StructField("record_pos", IntegerType()), StructField("keys", ArrayType(StringType())), *RECORD_SCHEMA.fields]))


def _record_arrays(bodies: list[str]) -> pa.Array:
    """The objects of each body, as a list per body."""
    ends, found = [0], []
    for body in bodies:
        elements = json.loads(body, parse_int=_Number, parse_float=_decimal, strict=False)
        found.extend((i, element) for i, element in enumerate(elements) if isinstance(element, dict))
        ends.append(len(found))
    columns = {
        "record_pos": pa.array([i for i, _ in found], pa.int32()),
        "keys": pa.array([list(map(_as_text, record)) for _, record in found], pa.list_(pa.string()))}
    for field in RECORD_SCHEMA.names:
        read, kind = (_as_point, _POINT) if field == "location" else (_as_text, pa.string())
        columns[field] = pa.array([read(record.get(field)) for _, record in found], kind)
    records = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), records)


def page_records(fetches: DataFrame) -> DataFrame:
    """One row per usable fetch: the page key and ``records``, an array of its
    objects with their position, their key names and the citation fields.

    Absent keys and JSON nulls give null, strings are kept as decoded, and
    numbers become their plain decimal text. ``location`` stays a nested point.
    Unknown keys are dropped, and so are array elements that are not objects.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PAGES_AT_ONCE):
                part = batch.slice(start, PAGES_AT_ONCE)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], _record_arrays(part.columns[-1].to_pylist())], [*PAGE_KEY, "records"])

    # Sent whole to executors, which then need no copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    pages = fetches.select(*PAGE_KEY, "body")
    return pages.mapInArrow(parsed, StructType([*pages.schema.fields[:-1], StructField("records", _RECORDS)]))


def record_objects(fetches: DataFrame) -> DataFrame:
    """The objects of usable fetches, one per row: the page key, ``record_pos``
    (position in the array), ``_keys`` and the citation fields."""
    return _each_record(page_records(fetches), F.col("_r.keys").alias("_keys"))


def records_of_pages(pages: DataFrame) -> DataFrame:
    """The rows of ``page_records``, one per record."""
    return _each_record(pages)


def _each_record(pages: DataFrame, *more: Column) -> DataFrame:
    each = pages.select(*PAGE_KEY, F.explode("records").alias("_r"))
    return each.select(*PAGE_KEY, "_r.record_pos", *more, *[F.col(f"_r.{f}").alias(f) for f in FEED_FIELDS])


def feed_records(pages: DataFrame) -> DataFrame:
    """All records of the usable fetches, keyed by delivery position."""
    return records_of_pages(page_records(usable_fetches(pages)))


def key_presence(objects: DataFrame, keys) -> DataFrame:
    """One row: the number of objects, and per key the objects that carry it."""
    return objects.agg(F.count(F.lit(1)).alias("_objects"),
                       *[F.count_if(F.array_contains("_keys", k)).alias(k) for k in keys])


def require_feed_columns(objects: DataFrame, required=REQUIRED_FIELDS) -> None:
    """Fail when there are no records or a required key appears in no record,
    naming every missing key."""
    row = key_presence(objects, required).collect()[0]
    problems = []
    if row["_objects"] == 0:
        problems.append("no records")
    missing = [k for k in required if row[k] == 0]
    if missing:
        problems.append("missing columns: " + ", ".join(missing))
    if problems:
        raise ValueError("feed ingest failed: " + "; ".join(problems))


def delivery_order() -> Column:
    return F.struct(*[F.col(c) for c in DELIVERY_ORDER])
