"""Helpers shared by the corpus operators."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeline.sources.tables import table_path

#: The ASCII white space that separates words.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
BATCH_ROWS = 10_000


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression that higher-order functions refer to from inside their
    lambdas would otherwise be evaluated again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of ``text``: runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE, -1), "")


def row_key(doc_id: Column) -> Column:
    """``doc_id`` as a join key under which null ids meet."""
    return F.coalesce(doc_id.cast("string"), F.lit(""))


def joined_sha256(pieces: DataFrame, key: str, order: str, text: str, separator: str) -> DataFrame:
    """``key`` and ``sha256`` of its texts joined in ``order``.

    A task reads the texts of a key as a stream and keeps only the hash so far,
    so a key may have any number of them.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = []
        for value, texts in groupby(rows, lambda row: row[0]):
            total = hashlib.sha256(next(texts)[1].encode())
            for _, piece in texts:
                total.update(f"{separator}{piece}".encode())
            found.append({key: value, "sha256": total.hexdigest()})
            if len(found) == BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(found)
                found = []
        if found:
            yield pa.RecordBatch.from_pylist(found)

    schema = pieces.select(key).withColumn("sha256", F.lit("")).schema
    return pieces.repartition(key).sortWithinPartitions(key, order).select(key, text).mapInArrow(hashed, schema)
