"""Short fingerprints of texts, for telling how much two texts are alike.

A fingerprint describes which groups of three bytes a text is rich in. Every
triplet of the UTF-8 text is hashed into one of 256 buckets, and each bucket is
written as the quartile that its count falls in. The length comes first, in
eighths of a doubling. Texts that share passages fill the same buckets, so few
quartiles differ between them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeline.sources.tables import WorkTables

BUCKET_BITS = 8
_ODD = np.uint32(0x9E3779B1)
#: Points that a difference of one eighth of a doubling in length counts.
LENGTH_POINTS = 12
#: Differences of this many points or more all mean "nothing alike".
MOST_POINTS = 384

EDITED = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def fingerprint(text: str) -> str:
    """The fingerprint of ``text`` in hexadecimal: two digits of length, then
    three bits a bucket, one for each quartile that the bucket's count exceeds.

    A text of fewer than three bytes is padded to one triplet; an empty text
    has no triplet, and zeros only.
    """
    data = text.encode()
    size = min(255, round(8 * math.log2(len(data) + 1)))
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    if data:
        codes = np.frombuffer(data.ljust(3, b"\0"), np.uint8).astype(np.uint32)
        triplets = (codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]
        counts = np.bincount((triplets * _ODD) >> np.uint32(32 - BUCKET_BITS), minlength=len(counts))
    quartiles = np.sort(counts)[len(counts) // 4::len(counts) // 4]
    return f"{size:02x}" + np.packbits(counts[:, None] > quartiles).tobytes().hex()


def likeness(one: str, other: str) -> float:
    """How alike two fingerprints are: 1 if equal, 0 from ``MOST_POINTS`` of difference.

    Each step between quartiles of a bucket is a point.
    """
    steps = (int(one[2:], 16) ^ int(other[2:], 16)).bit_count()
    length = LENGTH_POINTS * abs(int(one[:2], 16) - int(other[:2], 16))
    return 1 - min(steps + length, MOST_POINTS) / MOST_POINTS


def fingerprint_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each row of ``docs``; null texts are empty."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text or "") for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found, pa.string())], ["doc_id", "fingerprint"])

    schema = docs.select("doc_id").withColumn("fingerprint", F.lit("")).schema
    return docs.select("doc_id", "text").mapInArrow(rows, schema)


def _compare(text: str, own: str, following: str, theirs: str) -> tuple:
    """The columns ``EDITED`` of one text and the text after it."""
    half = len(text) // 2
    edited = text[:len(text) - half] + following[:half]
    mark = fingerprint(edited)
    return (len(text), hashlib.sha256(edited.encode()).hexdigest(), own, mark,
            likeness(own, mark), likeness(own, theirs))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


_RESULT = [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
           ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
           ("near_edited", pa.float64()), ("near_next", pa.float64())]


def compare_edited(docs: DataFrame) -> DataFrame:
    """How far fingerprints recognise a text whose second half was replaced.

    ``docs`` needs ``doc_id`` (whole numbers) and ``text``; other columns are
    ignored. In each text the last half, rounded down, gives way to as many first
    characters of the next document, or all it has. Documents follow each other
    by ``doc_id``, null first, and rows of one id by a hash of their text; after
    the last comes the first. Null texts are empty.

    Returns one row per input row: ``doc_id``, ``n_chars``, ``edited_sha256`` of
    the edited text, both fingerprints, and the likeness of the text to its
    edited form (``near_edited``) and to the next document (``near_next``).

    Texts are sorted into ranges of ids, and each task compares neighbours as
    they pass. Only the first and last text of a range are kept, to be compared
    across its edges.
    """
    tables = WorkTables(docs.sparkSession, "fingerprints")
    schema = pa.schema([*_RESULT, ("part", pa.int32()), ("first", pa.string()), ("last", pa.string())])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                text = text or ""
                mark, first = fingerprint(text), text
                if before:
                    rows.append((before[0], *_compare(*before[1:3], text, mark), part, before[3], None))
                    first = None
                before = doc_id, text, mark, first
            if rows:
                yield _batch(rows, schema)
        if before:
            doc_id, text, mark, first = before
            yield _batch([(doc_id, len(text), None, mark, None, None, None, part, first, text)], schema)

    order = ["doc_id", "tie"]
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("tie"), "text")
    compared = tables.store(
        keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text").mapInArrow(
            neighbours, f"doc_id long, {EDITED}, part int, first string, last string"), "compared")

    # One row per range; the range after the last is the first.
    following = F.coalesce(F.lead("part").over(Window.orderBy("part")),
                           F.min("part").over(Window.partitionBy()))
    ranges = compared.where("last is not null").select("part", following.alias("following"))
    firsts = compared.where("first is not null").select(F.col("part").alias("following"), "first")
    edges = (compared.where("last is not null").select("doc_id", "part", F.col("last").alias("text"))
             .join(ranges, "part").join(firsts, "following").select("doc_id", "text", "first"))

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, *_compare(text, fingerprint(text), first, fingerprint(first)))
                    for doc_id, text, first in zip(*(column.to_pylist() for column in batch.columns))]
            if rows:
                yield _batch(rows, pa.schema(_RESULT))

    inner = compared.where("last is null").select("doc_id", *(name for name, _ in _RESULT[1:]))
    return inner.unionByName(edges.mapInArrow(across, f"doc_id long, {EDITED}"))
