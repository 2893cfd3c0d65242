"""Logs of published micro-batches, and their compaction.

A log is a folder with one sub-folder per batch, each put in place by a single
rename. Many small batches make reading slow, so ``compact`` gathers those not
gathered before in one segment, beside the log. A segment too appears by a single
rename, and its name says which batches it holds. Readers take the segments
that follow each other from the first batch on, and then the batches after them.
So they see each record exactly once, whether a compaction has yet to start, is
under way, was stopped or is done.

Gathered batches are not deleted, as readers and streams may still be using them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _names(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder``, none if it does not exist."""
    _, path, fs = _fs(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []


def _publish(df: DataFrame, staging: str, target: str) -> None:
    """Write ``df`` to ``staging`` and rename it to ``target``, unless that is there already."""
    spark = df.sparkSession
    jvm, target_path, fs = _fs(spark, target)
    if fs.exists(target_path):
        return
    df.write.mode("overwrite").parquet(staging)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), target_path):
        raise RuntimeError(f"could not publish {target}")


def publish_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Publish ``df`` as ``<folder>/batch_id=<n>`` once: written to staging,
    then renamed into place unless an earlier attempt already published it."""
    _publish(df, f"{folder}_staging/{BATCH}={batch_id}", f"{folder}/{BATCH}={batch_id}")


def _segments(spark: SparkSession, folder: str) -> tuple[list[str], int]:
    """Paths of the segments in use, and the first batch after them.

    Of segments that start with the same batch the longest counts, should two
    compactions have run at once.
    """
    ends: dict[int, int] = {}
    for name in _names(spark, f"{folder}_compacted"):
        if found := re.fullmatch(r"batches-(\d+)-(\d+)", name):
            start, end = map(int, found.groups())
            ends[start] = max(end, ends.get(start, 0))
    paths, following = [], 0
    while following in ends:
        paths.append(f"{folder}_compacted/batches-{following}-{ends[following]}")
        following = ends[following] + 1
    return paths, following


def _batches(spark: SparkSession, folder: str, first: int) -> list[int]:
    ids = [int(name.partition("=")[2]) for name in _names(spark, folder) if name.startswith(f"{BATCH}=")]
    return sorted(number for number in ids if number >= first)


def _read(spark: SparkSession, folder: str, schema: StructType, segments: list[str], batches: list[int]) -> DataFrame:
    full = StructType([*schema.fields, StructField(BATCH, LongType())])
    parts = [spark.read.schema(full).parquet(*segments)] if segments else []
    if batches:
        parts.append(spark.read.schema(full).option("basePath", folder).parquet(
            *[f"{folder}/{BATCH}={number}" for number in batches]))
    return parts[0].unionByName(parts[-1]) if len(parts) == 2 else parts[0] if parts else spark.createDataFrame([], full)


def read_published(spark: SparkSession, folder: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All published rows of ``folder`` with their batch (only those before ``before``)."""
    segments, following = _segments(spark, folder)
    rows = _read(spark, folder, schema, segments, _batches(spark, folder, following))
    return rows.where(F.col(BATCH) < before) if before is not None else rows


def compact(spark: SparkSession, folder: str, schema: StructType, key: Sequence[str] = ()) -> None:
    """Gather the batches published since the last compaction in one segment.

    With ``key``, only the latest row of each key is kept. Without new batches
    nothing happens. A stopped run leaves only a staging folder that nobody reads.
    """
    _, following = _segments(spark, folder)
    batches = _batches(spark, folder, following)
    if batches:
        rows = _read(spark, folder, schema, [], batches)
        if key:
            rows = latest_per_key(rows, key, keep_batch=True)
        _publish(rows, f"{folder}_staging/{uuid.uuid4().hex}", f"{folder}_compacted/batches-{following}-{batches[-1]}")


def latest_per_key(log: DataFrame, key: Sequence[str], keep_batch: bool = False) -> DataFrame:
    """The most recent published row of each key in an update-mode log."""
    values = [c for c in log.columns if c not in (*key, BATCH)]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"), F.max(BATCH).alias(BATCH))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values], *([BATCH] if keep_batch else []))
