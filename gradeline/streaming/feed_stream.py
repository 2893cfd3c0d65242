"""Structured Streaming over the incremental feed.

Fetches land as Parquet files in a landing folder, in fetch order. One
stream ingests them into a raw table; further streams read that table and
keep stateful aggregations (visits, distinct records, merged citations,
per-restaurant activity) in Spark's checkpointed state store.

Exactly-once output without a transactional table format: every micro-batch
publishes its output under ``batch_id=<n>``. The batch is written to a
staging folder and renamed into place only if that batch was not published
before, so a batch replayed after a failure (Structured Streaming replays a
batch with the same input) never adds rows twice, and downstream file
streams only ever see whole, final folders. Aggregations emit changed keys
(update mode); the current table is the latest row per key across batches.
``compact_logs`` gathers the batches published so far (see ``batch_log``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from gradeline.functions import first_non_null
from gradeline.operators import cleaning, merge, modelling
from gradeline.sources import feed
from gradeline.sources.tables import write_and_reload
from gradeline.streaming.batch_log import BATCH, compact, latest_per_key, publish_batch, read_published

FETCH_SCHEMA = StructType([
    StructField("page_id", LongType()), StructField("fetched_at", TimestampNTZType()),
    StructField("endpoint", StringType()), StructField("increment_date", DateType()),
    StructField("request_offset", LongType()), StructField("page_size", IntegerType()),
    StructField("status", IntegerType()), StructField("body", StringType()),
])
#: Pages whose records are published as one file. Streams take a number of files
#: at each step, and every step costs time for all of its state.
PAGES_PER_FILE = 250
RAW_SCHEMA = StructType(
    [StructField("increment_date", DateType()), StructField("request_offset", LongType()),
     StructField("record_pos", IntegerType())] + list(feed.RECORD_SCHEMA.fields)
)


def _run(query_writer, checkpoint: str, once: bool = True) -> None:
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    q = writer.start()
    if once:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


# ------------------------------------------------------------------- ingest

def fetch_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Fetches as they land, oldest files first."""
    return (spark.readStream.schema(FETCH_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(landing))


def ingest_batch(root: str) -> Callable[[DataFrame, int], None]:
    """The per-batch ingest step: take each page from its first valid fetch
    (earliest in the batch, and only if no earlier batch took it), and
    publish the records and the page ledger for the batch."""
    raw_dir, ledger_dir = f"{root}/raw", f"{root}/pages"

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        valid = feed.fetch_outcome(batch).where(F.col("_outcome") == "valid")
        first = (valid.withColumn("_r", F.row_number().over(
            Window.partitionBy(*feed.PAGE_KEY).orderBy("fetched_at", "page_id"))).where("_r = 1"))
        taken = read_published(spark, ledger_dir, StructType(RAW_SCHEMA.fields[:2]), before=batch_id)
        new = first.join(taken.select(*feed.PAGE_KEY), on=list(feed.PAGE_KEY), how="left_anti")
        new = new.coalesce(max(1, -(-batch.count() // PAGES_PER_FILE))).persist()
        publish_batch(feed.records_of_pages(feed.page_records(new)), raw_dir, batch_id)
        publish_batch(new.select(*feed.PAGE_KEY), ledger_dir, batch_id)
        new.unpersist()

    return step


def run_ingest(spark: SparkSession, landing: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Ingest all landed fetches (until caught up) and return the raw table."""
    writer = fetch_stream(spark, landing, files_per_batch).writeStream.foreachBatch(ingest_batch(root))
    _run(writer, f"{root}/checkpoints/ingest")
    return raw_table(spark, root)


def raw_table(spark: SparkSession, root: str) -> DataFrame:
    return read_published(spark, f"{root}/raw", RAW_SCHEMA).drop(BATCH)


def compact_logs(spark: SparkSession, root: str) -> DataFrame:
    """Gather all published records, and the list of pages taken, in few files.

    Returns the raw table. Streams go on as before: they read the batches, which
    stay, and find taken pages in the gathered list.
    """
    compact(spark, f"{root}/raw", RAW_SCHEMA)
    compact(spark, f"{root}/pages", StructType(RAW_SCHEMA.fields[:2]))
    return raw_table(spark, root)


def raw_stream(spark: SparkSession, root: str, files_per_batch: int = 16) -> DataFrame:
    """The ingested records as a stream (published batch folders)."""
    schema = StructType(list(RAW_SCHEMA.fields) + [StructField(BATCH, LongType())])
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{root}/raw"))


# ------------------------------------------------------ stateful aggregates

def _publish_updates(folder: str) -> Callable[[DataFrame, int], None]:
    def step(updates: DataFrame, batch_id: int) -> None:
        publish_batch(updates, folder, batch_id)
    return step


def _run_aggregate(spark: SparkSession, root: str, name: str, aggregated: DataFrame, schema: StructType,
                   key: Sequence[str]) -> DataFrame:
    """Run a stateful aggregation until it has caught up, gather the keys it
    changed, and return the current row of every key."""
    folder = f"{root}/{name}/log"
    writer = aggregated.writeStream.outputMode("update").foreachBatch(_publish_updates(folder))
    _run(writer, f"{root}/checkpoints/{name}")
    compact(spark, folder, schema, key)
    return _current(spark, root, name, schema, key)


def _current(spark: SparkSession, root: str, name: str, schema: StructType, key: Sequence[str]) -> DataFrame:
    return latest_per_key(read_published(spark, f"{root}/{name}/log", schema), key)


VALUE_FIELDS = feed.FEED_FIELDS


def run_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct record once, with its first delivery and delivery count.

    The state store keeps one entry per distinct record across restarts.
    """
    agg = (raw_stream(spark, root).groupBy(*VALUE_FIELDS)
           .agg(F.min(F.struct(*feed.DELIVERY_ORDER)).alias("_first"), F.count(F.lit(1)).alias("deliveries")))
    agg = agg.select(*VALUE_FIELDS, *[F.col(f"_first.{c}").alias(f"first_{c}") for c in feed.DELIVERY_ORDER],
                     "deliveries")
    schema = StructType([f for f in RAW_SCHEMA.fields[3:]] + [
        StructField("first_increment_date", DateType()), StructField("first_request_offset", LongType()),
        StructField("first_record_pos", IntegerType()), StructField("deliveries", LongType())])
    return _run_aggregate(spark, root, "dedup", agg, schema, VALUE_FIELDS)


def _cleaned_stream(spark: SparkSession, root: str) -> DataFrame:
    return merge.clean_feed_records(raw_stream(spark, root).drop(BATCH))


_VISIT_COLS = StructType([
    StructField("camis", StringType()), StructField("inspection_date", TimestampNTZType()),
    StructField("inspection_type", StringType()), StructField("action", StringType()),
    StructField("score", LongType()), StructField("grade", StringType()),
    StructField("grade_date", TimestampNTZType()), StructField("violation_count", LongType()),
    StructField("critical_violation_count", LongType()), StructField("_boro", StringType()),
])


def run_visit_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Visit rows maintained as records stream in; the first non-null values
    follow delivery order."""
    order = feed.delivery_order()
    kept = _cleaned_stream(spark, root).where(
        F.col("camis").isNotNull() & F.col("inspection_date").isNotNull() & F.col("inspection_type").isNotNull())
    agg = kept.groupBy(*modelling.VISIT_KEY).agg(
        *[first_non_null(F.col(c), order).alias(c) for c in modelling.VISIT_FIELDS],
        F.count("violation_code").alias("violation_count"),
        F.count_if(F.col("critical_flag") == modelling.CRITICAL).alias("critical_violation_count"),
        first_non_null(F.col("boro"), order).alias("_boro"))
    _run_aggregate(spark, root, "visits", agg, _VISIT_COLS, modelling.VISIT_KEY)
    return visit_table(spark, root)


def _current_visits(spark: SparkSession, root: str) -> DataFrame:
    return _current(spark, root, "visits", _VISIT_COLS, modelling.VISIT_KEY)


def visit_table(spark: SparkSession, root: str) -> DataFrame:
    return _current_visits(spark, root).drop("_boro").withColumn("has_violation", F.col("violation_count") > 0)


def borough_scores(spark: SparkSession, root: str) -> DataFrame:
    """Mean score per borough of the visits streamed so far."""
    return (_current_visits(spark, root).where(F.col("score").isNotNull())
            .groupBy(F.col("_boro").alias("boro"))
            .agg(F.count(F.lit(1)).alias("visits"), F.avg("score").alias("avg_score")))


def run_silver_merge(spark: SparkSession, root: str, silver: DataFrame) -> DataFrame:
    """Merge streamed records into Silver: the state store keeps the newest
    version of every citation key seen so far; the merged table, written
    anew by each run, replaces the base rows of those keys."""
    silver_cols = [c for c in cleaning.SILVER_COLUMNS if c != "row_id"]
    key = list(merge.CITATION_KEY)
    newest = F.struct(F.col("record_date").isNotNull(), F.col("record_date"),
                      *[F.col(c) for c in feed.DELIVERY_ORDER])
    payload = F.struct(*[F.col(c) for c in silver_cols if c not in key], *[F.col(c) for c in feed.DELIVERY_ORDER])
    agg = (_cleaned_stream(spark, root).groupBy(*key).agg(F.max_by(payload, newest).alias("_u"))
           .select(*key, "_u.*"))
    best = _run_aggregate(spark, root, "silver_merge", agg, _merge_schema(silver), key)
    return write_and_reload(merge.upsert_citations(silver, best), f"{root}/silver_merge/silver")


def _merge_schema(silver: DataFrame) -> StructType:
    key = list(merge.CITATION_KEY)
    fields = {f.name: f for f in silver.schema.fields}
    rest = [fields[c] for c in cleaning.SILVER_COLUMNS if c not in ("row_id", *key)]
    return StructType([fields[k] for k in key] + rest + list(RAW_SCHEMA.fields[:3]))


def run_restaurant_activity(spark: SparkSession, root: str) -> DataFrame:
    """Records per restaurant and the feed days they arrived on.

    State is kept per (camis, increment_date), so a restaurant holding a
    large share of the feed is still split by day before the final roll-up.
    """
    agg = raw_stream(spark, root).groupBy("camis", "increment_date").agg(F.count(F.lit(1)).alias("records"))
    schema = StructType([StructField("camis", StringType()), StructField("increment_date", DateType()),
                         StructField("records", LongType())])
    days = _run_aggregate(spark, root, "activity", agg, schema, ["camis", "increment_date"])
    return (days.groupBy("camis").agg(F.sum("records").cast("bigint").alias("records"),
                                      F.count(F.lit(1)).alias("increment_days"),
                                      F.min("increment_date").alias("first_increment_date"),
                                      F.max("increment_date").alias("last_increment_date")))


def run_late_page_watermark(spark: SparkSession, landing: str, root: str, delay: str = "6 hours",
                            window: str = "1 hour", files_per_batch: int = 1) -> DataFrame:
    """Records per fetch hour, with a watermark ``delay`` behind the newest
    fetch: pages fetched later than that are dropped rather than reopening
    closed hours. A page counts from its first valid fetch; a repeated fetch is
    ignored if it comes within ``delay`` of it, and counts again after that."""
    valid = (feed.fetch_outcome(fetch_stream(spark, landing, files_per_batch))
             .where(F.col("_outcome") == "valid")
             .withColumn("_event", _as_utc_instant(F.col("fetched_at")))
             .withWatermark("_event", delay)
             .dropDuplicatesWithinWatermark(list(feed.PAGE_KEY)))
    agg = (valid.groupBy(F.window("_event", window).alias("w"))
           .agg(F.count(F.lit(1)).alias("pages"), F.sum("_records").cast("bigint").alias("records"))
           .select(_as_wall_clock(F.col("w.start")).alias("window_start"),
                   _as_wall_clock(F.col("w.end")).alias("window_end"), "pages", "records"))
    schema = StructType([StructField("window_start", TimestampNTZType()), StructField("window_end", TimestampNTZType()),
                         StructField("pages", LongType()), StructField("records", LongType())])
    return _run_aggregate(spark, root, "late_watermark", agg, schema, ["window_start", "window_end"])


_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _as_utc_instant(ntz: Column) -> Column:
    """A zone-free timestamp as the instant of that wall-clock time in UTC
    (watermarks need instants); independent of the session time zone."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), ntz)
    return F.timestamp_micros(micros)


def _as_wall_clock(instant: Column) -> Column:
    """Inverse of :func:`_as_utc_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH_NTZ))
