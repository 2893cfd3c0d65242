"""Removal of byte strings that occur earlier in the corpus.

Every byte covered by a ``length``-byte string that also starts earlier (in a
document with a smaller id, or earlier in the same document) is removed.

Ranking all positions of a corpus at every doubling of a prefix would sort each
byte several times. Here names double inside a document only: names of 2, 4, 8,
... bytes are built from pairs of names half as long. Spark then sorts the
positions that decide: in each ``length``-byte window the position with the
least 32-byte name, its anchor. Equal windows have equal anchors. Then

1. positions are sorted by their 32-byte name; a position whose name is unique
   drops out;
2. the rest are told apart by the whole stretch of text that their windows
   cover; a stretch that occurred before is a repeat from end to end;
3. where one name stands in different stretches, the windows of the stretches
   are compared; all but the first of each are repeats.

A common line gives a name that stands in very many documents. Each task first
settles what its own positions show, and sends two of a name at most.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeline.sources.tables import WorkTables


ANCHOR_BYTES = 32
#: Bytes handled at once; positions within a piece fit the low 24 bits.
PIECE_BYTES = 1 << 22
BATCH_ROWS = 50_000
KEYS = ["id", "tie"]
_POSITION = np.uint64((1 << 24) - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_2 = np.uint64(0xC2B2AE3D27D4EB4F)


def doubled_names(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit name of the ``length`` bytes (a power of two) at each position."""
    names, size = (data.astype(np.uint64) + np.uint64(1)) * _ODD, 1
    while size < length:
        names = names[:-size] * _ODD_2 + (names[size:] ^ (names[size:] >> np.uint64(29)))
        names *= _ODD
        size *= 2
    return names ^ (names >> np.uint64(32))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values, by doubling."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def anchors(data: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Name, first window start and number of windows of each anchor, in pieces.

    Ties go to the first position of a window, which depends on nothing
    outside the window.
    """
    whole = np.frombuffer(data, np.uint8)
    for begin in range(0, len(whole) - length + 1, PIECE_BYTES):
        names = doubled_names(whole[begin:begin + PIECE_BYTES + length - 1], ANCHOR_BYTES)
        packed = (names & ~_POSITION) | np.arange(len(names), dtype=np.uint64)
        chosen = sliding_least(packed, length - ANCHOR_BYTES + 1) & _POSITION
        starts = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
        yield names[chosen[starts].astype(np.int64)], begin + starts, np.diff(np.r_[starts, len(chosen)])


def _text_bytes(column: pa.Array) -> Iterator[bytes]:
    return ((text.as_py() or "").encode() for text in column)


def _in_batches(found: Iterable[tuple], rows: pa.RecordBatch, columns: list[str]) -> Iterator[pa.RecordBatch]:
    """Batches of ``rows``' keys and ``columns`` from a row number and arrays per item."""
    waiting, size = [], 0

    def batch() -> pa.RecordBatch:
        numbers, *arrays = (np.concatenate(part) for part in zip(*waiting))
        keys = rows.select(KEYS).take(pa.array(numbers))
        return pa.RecordBatch.from_arrays([*keys.columns, *map(pa.array, arrays)], [*KEYS, *columns])

    for row, *arrays in found:
        waiting.append((np.full(len(arrays[0]), row), *arrays))
        size += len(arrays[0])
        if size >= BATCH_ROWS:
            yield batch()
            waiting, size = [], 0
    if waiting:
        yield batch()


def _settled(rows: pa.RecordBatch) -> pa.RecordBatch:
    """``rows`` with what they show about each other.

    A stretch that occurs earlier among them is ``repeated``. Once two different
    stretches of a name go to meet others of that ``name``, the rest need not:
    their windows have to be compared anyway. Rows so decided get a ``name`` of
    their own, and the latter keep theirs in ``mixed``.
    """
    name, stretch, start, ids, ties = (
        rows[column].fill_null(0).to_numpy() for column in ("name", "stretch", "start", "id", "tie"))
    row = np.stack([rows["id"].is_valid().to_numpy(zero_copy_only=False), ids, ties, start])
    order = np.lexsort((*row[::-1], stretch, name))
    name, stretch, row = name[order], stretch[order], row[:, order]
    new_name = np.r_[True, name[1:] != name[:-1]]
    new_stretch = new_name | np.r_[True, stretch[1:] != stretch[:-1]]
    number = np.cumsum(new_stretch)
    repeated = (row != row[:, np.flatnonzero(new_stretch)[number - 1]]).any(axis=0)
    mixed = ~repeated & (number - number[np.flatnonzero(new_name)][np.cumsum(new_name) - 1] >= 2)
    own = row.astype(np.uint64)
    own = ((own[1] * _ODD + own[2]) * _ODD_2 + own[3]) * _ODD
    names = np.where(repeated | mixed, own.view(np.int64), name)
    columns = {**dict(zip(rows.schema.names, rows.take(pa.array(order)).columns)), "name": pa.array(names),
               "repeated": pa.array(repeated), "mixed": pa.array(name, mask=~mixed)}
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _covered(spans: list[dict], size: int) -> tuple[int, list[tuple[int, int]]]:
    """Number of runs covered by ``spans``, and the gaps that remain."""
    runs, gaps, end = 0, [], 0
    for start, stop in sorted((span["start"], span["stop"]) for span in spans):
        if start > end or not runs:
            runs += 1
            gaps.append((end, start))
        end = max(end, stop)
    return runs, [*gaps, (end, size)]


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows are ordered by ``doc_id``, null first; rows that share an id by text."""
    return docs.select(F.col("doc_id").cast("long").alias("id"), F.hash("text").alias("tie"), "text")


def _with_text(keyed: DataFrame, found: DataFrame, how: str) -> DataFrame:
    same = keyed["id"].eqNullSafe(found["id"]) & (keyed["tie"] == found["tie"])
    return keyed.join(found, same, how).drop(found["id"], found["tie"])


def repeated_spans(docs: DataFrame, tables: WorkTables, length: int) -> DataFrame:
    """Spans ``start``, ``stop`` (bytes) of each row that occur earlier."""
    if length < 2 * ANCHOR_BYTES:
        raise ValueError(f"length must be {2 * ANCHOR_BYTES} or more")

    def anchors_of(texts: pa.Array) -> Iterator[tuple]:
        for row, data in enumerate(_text_bytes(texts)):
            for names, starts, counts in anchors(data, length):
                stretches = np.fromiter(
                    (xxhash.xxh3_64_intdigest(data[s:s + n + length - 1])
                     for s, n in zip(starts.tolist(), counts.tolist())), np.uint64, len(starts))
                yield row, names.view(np.int64), stretches.view(np.int64), starts, counts

    def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(_settled, _in_batches(
                anchors_of(batch["text"]), batch, ["name", "stretch", "start", "windows"]))

    keyed = _keyed(docs)
    positions = keyed.mapInArrow(
        anchor_rows, "id long, tie int, name long, stretch long, start long, windows long, repeated boolean, mixed long")
    by_name = Window.partitionBy("name")
    in_stretch = Window.partitionBy("name", "stretch").orderBy(*KEYS, "start")
    ranked = tables.store(
        positions.repartition("name")
        .withColumns({"turn": F.rank().over(in_stretch),
                      "least": F.min("stretch").over(by_name),
                      "most": F.max("stretch").over(by_name)})
        .where("repeated or mixed is not null or turn > 1 or least != most")
        .select(*KEYS, F.coalesce("mixed", "name").alias("name"), "start", "windows",
                (F.col("repeated") | (F.col("turn") > 1)).alias("repeated")), "ranked")

    def stretches_of(texts: pa.Array, parts: pa.Array) -> Iterator[tuple]:
        for data, (row, found) in zip(_text_bytes(texts), enumerate(parts)):
            names, starts, counts = zip(*((p["name"], p["start"], p["windows"]) for p in found.as_py()))
            cut = np.array([data[s:s + n + length - 1] for s, n in zip(starts, counts)], object)
            yield row, np.array(names), np.array(starts), np.array(counts), cut

    def stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _in_batches(
                stretches_of(batch["text"], batch["parts"]), batch, ["name", "start", "windows", "data"])

    parts = ranked.where("not repeated").groupBy(*KEYS).agg(
        F.collect_set(F.struct("name", "start", "windows")).alias("parts"))
    in_window = Window.partitionBy("name", "window").orderBy(*KEYS, "start")
    shift = F.explode(F.sequence(F.lit(0).cast("long"), F.col("windows") - 1))
    windows = (
        _with_text(keyed, parts, "inner")
        .mapInArrow(stretch_rows, "id long, tie int, name long, start long, windows long, data binary")
        .repartition("name").select(*KEYS, "name", "start", "data", shift.alias("shift"))
        .select(*KEYS, "name", (F.col("start") + F.col("shift")).alias("start"), F.xxhash64(
            F.substring("data", F.col("shift").cast("int") + 1, F.lit(length))).alias("window"))
        .withColumn("turn", F.rank().over(in_window)).where("turn > 1")
        .select(*KEYS, "start", (F.col("start") + length).alias("stop")))
    whole = ranked.where("repeated").select(
        *KEYS, "start", (F.col("start") + F.col("windows") + length - 1).alias("stop"))
    return whole.union(windows)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Each document without the bytes of strings that occur earlier.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts
    are UTF-8 bytes, null is empty, and matches never cross documents. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs)
    and ``kept`` (the remaining bytes). Null ids come before all others. Rows
    with one id and one text are the same document and get the same result.
    """
    tables = WorkTables(docs.sparkSession, "repeats")
    spans = repeated_spans(docs, tables, length).groupBy(*KEYS).agg(
        F.collect_set(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data, spans in zip(_text_bytes(batch["text"]), batch["spans"].to_pylist()):
                runs, gaps = _covered(spans or [], len(data))
                kept = b"".join(data[start:stop] for start, stop in gaps)
                rows.append((len(data), len(data) - len(kept), runs, kept))
            sizes, removed, runs, kept = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (
        _with_text(_keyed(docs), spans, "left").select(F.col("id").alias("doc_id"), "text", "spans")
        .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
