"""Finding the few rows of a large table that can have a match.

Comparing whole rows means shuffling them all. A hash of the compared columns
tells most rows apart without that: rows whose hash occurs nowhere else have no
match, and only the others must meet to be compared exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeline.sources.tables import WorkTables

#: Every executor gets at most so many marks, each for 64 hashes (about 80 bytes of memory a mark).
MOST_HASHES = 2_000_000


def with_hash(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``_hash``, which is equal for rows with equal ``columns`` (nulls equal)."""
    # Maps cannot be hashed; equal rows have equal hashes without them too.
    hashed = [c for c in columns if "map<" not in df.schema[c].dataType.simpleString()]
    return df.withColumn("_hash", F.xxhash64(*hashed) if hashed else F.lit(0).cast("bigint"))


def split_by_hash(rows: DataFrame, hashes: DataFrame, most: int = MOST_HASHES) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``_hash`` is not among ``hashes``, and the other rows.

    No row is shuffled for that. Each hash sets one bit in one of ``most`` marks, so
    their size is bounded however many hashes there are. Some rows without a match
    share a bit with a hash and are among the others; without marks, all rows are.
    """
    if not most:
        return rows.where(F.lit(False)).drop("_hash"), rows.drop("_hash")
    mark, bit = F.pmod(F.shiftright("_hash", 6), F.lit(most)).alias("_mark"), F.expr("CAST(_hash & 63 AS INT)")
    marks = hashes.groupBy(mark).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_bits"))
    marks = WorkTables(rows.sparkSession, "hashes").store(marks, "marks")
    marked = rows.withColumn("_mark", mark).join(F.broadcast(marks), "_mark", "left")
    found = F.getbit(F.coalesce("_bits", F.lit(0).cast("bigint")), bit) == 1
    return marked.where(~found).select(_values(rows)), marked.where(found).select(_values(rows))


def _values(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if c != "_hash"]


def split_copies(rows: DataFrame, most: int = MOST_HASHES) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``_hash`` no other row has, and the other rows, which include all copies."""
    repeated = rows.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    return split_by_hash(rows, repeated, most)


def split_by_keys(rows: DataFrame, keys: DataFrame, most: int = MOST_HASHES) -> tuple[DataFrame, DataFrame]:
    """Rows that equal no row of ``keys`` in its columns for sure, and the other rows."""
    return split_by_hash(with_hash(rows, keys.columns), with_hash(keys, keys.columns).select("_hash"), most)
