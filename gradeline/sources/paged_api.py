"""A parallel reader for paged JSON APIs (``$limit`` / ``$offset`` paging).

Each page request is one input partition, so pages download concurrently
on the executors. A request is retried on any error (network, HTTP status
or a body that is not valid JSON) with exponential backoff; a body that is
valid JSON but not an array fails at once, as the API then answered with an
error object. Records come back as JSON text and are decoded by Spark.

Pages are planned on the driver: either a known row count gives the
offsets, or one-record probes find the end by doubling and bisection
(O(log n) requests) before the parallel download.
"""

from __future__ import annotations

import json
import time
import urllib.parse
import urllib.request
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

DEFAULT_PAGE_SIZE = 10_000
DEFAULT_ATTEMPTS = 4
DEFAULT_BACKOFF = 2.0
DEFAULT_TIMEOUT = 120.0
#: Parallel pages need one fixed row order, or rows repeat and go missing.
ROW_ORDER = ":id"


class PageError(RuntimeError):
    """A page could not be read after every attempt, or had a bad shape."""


@dataclass(frozen=True)
class PageRequest(InputPartition):
    page: str
    offset: int
    limit: int


def http_fetch(url: str, timeout: float):
    def fetch(page: str, offset: int, limit: int) -> tuple[int, str]:
        sep = "&" if "?" in url else "?"
        query = urllib.parse.urlencode({"$limit": limit, "$offset": offset, "$order": ROW_ORDER})
        try:
            with urllib.request.urlopen(f"{url}{sep}{query}", timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
    return fetch


def fetch_page(fetch, request: PageRequest, attempts: int, backoff: float) -> list:
    """One page as a list of records, retrying errors with backoff."""
    last = None
    for attempt in range(attempts):
        try:
            status, body = fetch(request.page, request.offset, request.limit)
            if status != 200:
                raise PageError(f"HTTP {status}")
            records = json.loads(body)
        except (OSError, ValueError, PageError) as err:
            last = err
            if attempt + 1 < attempts:
                time.sleep(backoff * (2 ** attempt))
            continue
        if not isinstance(records, list):
            raise PageError(f"page {request.page}: response is not a JSON array")
        return records
    raise PageError(f"page {request.page} failed after {attempts} attempts: {last}")


def _transport(options: dict):
    return http_fetch(options["source"], float(options.get("timeout", DEFAULT_TIMEOUT)))


class PagedJsonReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        limit = int(self.options.get("pageSize", DEFAULT_PAGE_SIZE))
        if "pages" in self.options:
            names = json.loads(self.options["pages"])
            return [PageRequest(str(n), int(o), limit) for n, o in names]
        rows = int(self.options["rows"]) if "rows" in self.options else count_rows(self.options)
        return [PageRequest(str(off), off, limit) for off in range(0, max(rows, 1), limit)]

    def read(self, partition: PageRequest):
        fetch = _transport(self.options)
        attempts = int(self.options.get("attempts", DEFAULT_ATTEMPTS))
        backoff = float(self.options.get("backoff", DEFAULT_BACKOFF))
        try:
            records = fetch_page(fetch, partition, attempts, backoff)
        except PageError as err:
            if self.options.get("onPageFailure", "fail") != "report":
                raise
            yield (partition.page, partition.offset, None, None, str(err))
            return
        for pos, record in enumerate(records):
            yield (partition.page, partition.offset, pos, json.dumps(record, ensure_ascii=False), None)


def count_rows(options: dict) -> int:
    """Find the number of rows with one-record probes: double the offset
    until a probe is empty, then bisect between the last hit and the miss."""
    fetch = _transport(options)
    attempts = int(options.get("attempts", DEFAULT_ATTEMPTS))
    backoff = float(options.get("backoff", DEFAULT_BACKOFF))

    def has_row(offset: int) -> bool:
        return bool(fetch_page(fetch, PageRequest(f"probe-{offset}", offset, 1), attempts, backoff))

    if not has_row(0):
        return 0
    hi = 1
    while has_row(hi):
        hi *= 2
    lo = hi // 2
    while hi - lo > 1:
        mid = (lo + hi) // 2
        lo, hi = (mid, hi) if has_row(mid) else (lo, mid)
    return hi


class PagedJsonDataSource(DataSource):
    """``spark.read.format("paged_json")`` with options ``source`` (URL),
    ``pageSize``, ``rows`` or ``pages`` (JSON list
    of [name, offset]), ``attempts``, ``backoff``, ``timeout`` and
    ``onPageFailure`` ('fail', the default, or 'report': one row with the
    error instead of the page's records)."""

    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> str:
        return "page string, page_offset bigint, record_pos int, record string, error string"

    def reader(self, schema) -> PagedJsonReader:
        return PagedJsonReader(self.options)


def register(spark: SparkSession) -> None:
    """Register the source with the session (and ship this module by value,
    so executors need not have the package installed)."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PagedJsonDataSource)


def read_pages(spark: SparkSession, source: str, **options) -> DataFrame:
    """All records of a paged JSON API as (page, page_offset, record_pos,
    record, error)."""
    register(spark)
    reader = spark.read.format("paged_json").option("source", source)
    for k, v in options.items():
        reader = reader.option(k, json.dumps(v) if k == "pages" else str(v))
    return reader.load()


def download_to_raw(spark: SparkSession, source: str, root: str, **options) -> DataFrame:
    """Download every page, decode the records into the raw citation
    columns, write them as the CSV raw layer below ``root`` together with the
    list of failed pages, and return the raw rows read back."""
    from pyspark.sql import functions as F

    from gradeline.sources import csv_layer, feed
    from gradeline.sources.tables import write_and_reload

    # Stored once, so each page is requested once however many outputs follow.
    pages = write_and_reload(read_pages(spark, source, **options), f"{root}/downloaded_pages")
    ok = pages.where(F.col("error").isNull())
    parsed = F.from_json("record", feed.RECORD_SCHEMA).alias("_r")
    rows = ok.select("page", "page_offset", "record_pos", parsed).select(
        "page", "page_offset", "record_pos", *[F.col(f"_r.{c}").alias(c) for c in feed.FEED_FIELDS])
    (pages.where(F.col("error").isNotNull()).select("page", "page_offset", "error")
     .write.mode("overwrite").parquet(f"{root}/failed_pages"))
    csv_layer.write_raw_csv(rows, f"{root}/raw_csv")
    return csv_layer.restore_types(csv_layer.read_raw_csv(spark, f"{root}/raw_csv", rows.columns), rows.schema)
