"""Near-duplicate documents by SimHash fingerprints and covering masks.

Fingerprints that differ in at most three bits are linked. Each of the 64 bit
positions carries a non-zero vector of four bits; for each of the 15 non-zero
vectors ``v``, a table keys fingerprints by the positions whose vector has odd
parity with ``v``. Three differing positions span at most three dimensions, so
some ``v`` is orthogonal to all three and that table gives both fingerprints
the same key: no pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeline.llm.common import row_key
from gradeline.llm.components import component_roots
from gradeline.sources.tables import WorkTables

HASH_SEED = 42
#: Fingerprints compared directly in one bucket; larger buckets are split by
#: a second set of masks over the bits that their key leaves free.
DIRECT_BUCKET = 16_384


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 without a word."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    if len(found) <= shingle_words:
        shingles = iter([b" ".join(found)])
    else:
        shingles = map(b" ".join, zip(*(found[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        block = hashes[start:start + 65_536].view(np.uint8)
        ones += np.unpackbits(block).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.uint64)[0])


def covering_masks(positions: list[int], max_bits: int) -> list[int]:
    """Bit masks of which at least one spares any ``max_bits`` of ``positions``."""
    vectors = 2 ** (max_bits + 1) - 1
    return [
        sum(1 << bit for k, bit in enumerate(positions)
            if ((k % vectors + 1) & table).bit_count() % 2)
        for table in range(1, vectors + 1)
    ]


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >= 2**63 else mask


def _masked(masks: list[int]) -> Column:
    return F.array(*(
        F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key"))
        for i, m in enumerate(masks)
    ))


def star_links(members: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """A star for each connected group of ``members``, instead of all its pairs."""
    waiting = np.sort(members)
    while len(waiting) > 1:
        centre, waiting = waiting[0], waiting[1:]
        frontier = [centre]
        while frontier and len(waiting):
            near = np.bitwise_count(waiting ^ frontier.pop()) <= max_bits
            if near.any():
                for member in waiting[near]:
                    yield int(centre), int(member)
                frontier.extend(waiting[near])
                waiting = waiting[~near]


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fp`` within ``max_bits``."""
    masks = covering_masks(list(range(64)), max_bits)
    keyed = fingerprints.select("fp", F.inline(_masked(masks)))
    sizes = keyed.groupBy("mask", "key").count().where("count > 1")
    free = [[bit for bit in range(64) if not m >> bit & 1] for m in masks]
    second = F.element_at(
        F.array(*(_masked(covering_masks(bits, max_bits)) for bits in free)), F.col("mask") + 1)
    whole = F.array(F.struct(F.lit(-1).alias("mask"), F.lit(0).cast("long").alias("key")))
    split = keyed.join(sizes, ["mask", "key"]).select(
        "fp", "mask", "key",
        F.inline(F.when(F.col("count") > DIRECT_BUCKET, second).otherwise(whole))
        .alias("second_mask", "second_key"))
    buckets = split.groupBy("mask", "key", "second_mask", "second_key").agg(
        F.collect_list("fp").alias("members")).where(F.size("members") > 1)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [
                link for members in batch.column(0)
                for link in star_links(members.values.to_numpy().view(np.uint64), max_bits)
            ]
            ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return buckets.select("members").mapInArrow(linked, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of each document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``text_hash`` (64-bit, tells rows with
    one id apart), ``fp`` (the fingerprint as a signed long) and
    ``component_id``, the smallest non-null ``doc_id`` reachable over links.
    A null or blank text has fingerprint 0 and is linked like any other.
    Equal fingerprints are grouped before links are sought, so copies, however
    many, count as one.
    """
    tables = WorkTables(docs.sparkSession, "simhash")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"],
                 pa.array(np.array(values, np.uint64).view(np.int64))],
                ["doc_id", "text_hash", "fp"])

    rows = tables.store(
        docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
        .mapInArrow(hashed, "doc_id long, text_hash long, fp long"), "fingerprints")
    classes = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = component_roots(fingerprint_links(classes.select("fp"), max_bits), tables)
    linked = classes.join(roots, classes.fp == roots.node).select("fp", "root", "first_id")
    least = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = tables.store(linked.join(least, "root").select("fp", "component_id"), "members")
    alone = classes.join(members, "fp", "left").select(
        "fp", F.coalesce("component_id", "first_id").alias("component_id"))
    return rows.join(alone, "fp").select("doc_id", "text_hash", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with
    the smallest ``doc_id`` (null last)."""
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    kept = (
        simhash_groups(docs, shingle_words, max_bits)
        .groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fp")))
        .agg(F.min(order).alias("row"))
        .select(row_key(F.col("row.doc_id")).alias("key"), F.col("row.text_hash").alias("hash")))
    keyed = docs.select(
        F.struct("*").alias("row"), row_key(docs["doc_id"]).alias("key"),
        F.xxhash64(docs["text"]).alias("hash"))
    return keyed.join(kept, ["key", "hash"], "left_semi").dropDuplicates(["key", "hash"]).select("row.*")
