"""Documents that hold benchmark passages, also reworded ones.

Passages are compared in a latent space: a randomised singular value
decomposition of the benchmark's TF-IDF passages, weighted by how many corpus
documents hold each term. Document passages close to a benchmark passage are
candidates. A candidate counts if most of the item's words follow in the same
order, or well over half of them do and the item's answer is there too. Texts
and passages without that many of an item's words are passed over beforehand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import filterfalse, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeline.llm.common import row_key
from gradeline.sources.tables import WorkTables

PASSAGE_WORDS = 32
ITEM_STRIDE = 16
#: A document's passages start this many times within the length of one.
PASSAGE_STRIDES = 4
LATENT_SIZE = 256
POWER_PASSES = 2
#: Finds nearly all that comparing word order everywhere finds, also of short
#: and reworded items; higher values lose some.
MIN_COSINE = 0.2
#: Least weight of a term as a share of the greatest. The rare words of an item
#: that leaked into many documents look common, yet they must still count.
MIN_WEIGHT = 0.3
#: Share of an item's words found in order: enough alone, and with the answer.
CLEAR_OVERLAP = 0.8
REWORDED_OVERLAP = 0.6
#: A shorter item proves nothing inside a longer text, where its words may stand by chance.
MIN_ITEM_WORDS = 4
#: Items compared in one pass over the corpus, which bounds what is broadcast.
BLOCK_ITEMS = 5_000
_WORD = re.compile(r"\w+")


class Item(NamedTuple):
    item_id: int
    words: list[str]
    answer: list[str]


def text_words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def distinct_words(text: str | None) -> set[str]:
    """The set of ``text_words``, found faster: repeated tokens are dropped first,
    and only those with other signs than letters and digits need a search."""
    tokens = set((text or "").lower().split())
    mixed = list(filterfalse(str.isalnum, tokens))
    return tokens.difference(mixed).union(_WORD.findall(" ".join(mixed)))


def common_length(first: list[str], second: list[str]) -> int:
    """Length of the longest common subsequence, by bit-parallel rows."""
    places: dict[str, int] = {}
    for i, word in enumerate(first):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(first)) - 1
    for word in second:
        met = row & places.get(word, 0)
        row = (row + met | row - met) & full
    return len(first) - row.bit_count()


def answer_of(text: str) -> list[str]:
    """The last sentence, which answers or ends an item; three words at least."""
    sentences = [words for part in re.split(r"[.!?\n]+", text) if (words := text_words(part))]
    return text_words(text)[-max(3, len(sentences[-1])):] if sentences else []


def _document_counts(docs: DataFrame, terms: dict[str, int]) -> tuple[int, np.ndarray]:
    """Number of documents, and how many of them hold each benchmark term."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, rows = shared.value, Counter(), 0
        for batch in batches:
            rows += batch.num_rows
            for text in batch["text"]:
                counts.update(known.keys() & distinct_words(text.as_py()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *map(known.get, counts)], pa.int64()), pa.array([rows, *counts.values()], pa.int64())], ["term", "n"])

    totals = dict(docs.select("text").mapInArrow(counted, "term long, n long")
                  .groupBy("term").agg(F.sum("n")).collect())
    return totals.pop(-1, 0), np.array([totals.get(i, 0) for i in range(len(terms))])


class LatentSpace(NamedTuple):
    terms: dict[str, int]
    weights: np.ndarray  # of each term, and last of any other word
    basis: np.ndarray  # terms and a zero row, by latent dimensions

    def numbers(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.terms.get, words, repeat(len(self.terms))), np.int64, len(words))

    def place(self, passages: list[np.ndarray]) -> np.ndarray:
        """Unit vectors of passages given as term numbers."""
        placed = np.array([self.weights[p] @ self.basis[p] for p in passages])
        return placed / np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-12)


def _passages(numbers: np.ndarray, stride: int) -> list[np.ndarray]:
    starts = range(0, max(1, len(numbers) - PASSAGE_WORDS + stride), stride)
    return [numbers[start:start + PASSAGE_WORDS] for start in starts]


def _places_by_word(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places sorted by their word, the rank of each place, and the sorted words; the end is marked."""
    order = np.argsort(numbers, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return np.append(order, 0), rank, np.append(numbers[order], -1)


def latent_space(items: DataFrame, terms: dict[str, int], weights: np.ndarray) -> LatentSpace:
    """Randomised SVD of the TF-IDF passages of ``items`` (``text``).

    Each pass multiplies a random basis by the passages and back, partition by
    partition; only sums the size of the basis meet.
    """
    size = min(LATENT_SIZE, len(terms))
    basis = np.random.default_rng(7).standard_normal((len(terms), size)).astype(np.float32)
    context = items.sparkSession.sparkContext
    rows = items.select("text").rdd
    for _ in range(POWER_PASSES):
        shared = context.broadcast(LatentSpace(terms, weights, basis))

        def product(part: Iterator, shared=shared) -> Iterator[np.ndarray]:
            space, total = shared.value, np.zeros_like(shared.value.basis)
            for row in part:
                for passage in _passages(space.numbers(text_words(row["text"])), ITEM_STRIDE):
                    tfidf = space.weights[passage]
                    tfidf = tfidf / max(np.linalg.norm(tfidf), 1e-12)
                    np.add.at(total, passage, np.outer(tfidf, tfidf @ space.basis[passage]))
            yield total

        basis = np.linalg.qr(rows.mapPartitions(product).treeReduce(np.add))[0].astype(np.float32)
        shared.unpersist()
    return LatentSpace(terms, weights, np.vstack([basis, np.zeros((1, size), np.float32)]))


class LeakFinder:
    def __init__(self, space: LatentSpace, items: list[Item]):
        self.space, self.items = space, items
        passages = [(i, p) for i, item in enumerate(items)
                    for p in _passages(space.numbers(item.words), ITEM_STRIDE)]
        self.owners = np.array([i for i, _ in passages])
        self.placed = space.place([p for _, p in passages])
        self.weighted = space.weights[:, None] * space.basis
        self.numbers = [np.unique(space.numbers(item.words), return_counts=True) for item in items]
        self.needed = np.array([REWORDED_OVERLAP * len(item.words) for item in items])
        self.lengths = np.array([min(PASSAGE_WORDS, len(item.words)) for item in items])
        holders: dict[str, list[int]] = {}
        for i, item in enumerate(items):
            for word in item.words:
                holders.setdefault(word, []).append(i)
        self.holders = {word: np.array(owners) for word, owners in holders.items()}

    def _reachable(self, found: set[str]) -> np.ndarray:
        """Items of which a text with the words ``found`` can hold enough."""
        known = [self.holders[word] for word in self.holders.keys() & found]
        there = np.bincount(np.concatenate(known), minlength=len(self.items)) if known else np.zeros(1)
        return np.flatnonzero(there >= self.needed)

    def _enough_around(self, numbers: np.ndarray, places_by_word: tuple[np.ndarray, ...], starts: np.ndarray,
                       length: int, chosen: np.ndarray) -> np.ndarray:
        """Whether the words around each passage could hold each chosen item:
        no word counts more often than the item has it.

        A word at some place counts for every window that reaches it, up to the
        one in which as many later places of the same word take over. Adding up
        where places start and cease to count gives all windows at once.
        """
        enough = np.zeros((len(starts), len(chosen)), bool)
        allowed = np.zeros(len(self.space.terms) + 1, np.int64)
        order, rank, sorted_numbers = places_by_word
        for column, i in enumerate(chosen):
            terms, times = self.numbers[i]
            allowed[terms] = times
            places = np.flatnonzero(allowed[numbers])
            if len(places) >= self.needed[i]:
                around, found = len(self.items[i].words), numbers[places]
                window = length + 2 * around
                successor = np.minimum(rank[places] + allowed[found], len(numbers))
                replaced = np.where(sorted_numbers[successor] == found, order[successor], len(numbers) + window)
                size = len(numbers) + window + 2
                there = np.cumsum(np.bincount(places + 1, minlength=size)
                                  - np.bincount(np.minimum(places + window, replaced) + 1, minlength=size))
                enough[:, column] = there[starts + length + around] >= self.needed[i]
            allowed[terms] = 0
        return enough

    def _place(self, numbers: np.ndarray, starts: np.ndarray, length: int, stride: int) -> np.ndarray:
        """Unit vectors of the passages at ``starts``. Passages overlap, so each
        stretch of ``stride`` words is summed once for all of them."""
        stretches = starts[:, None] // stride + np.arange(-(-length // stride))
        needed, where = np.unique(stretches, return_inverse=True)
        places = needed[:, None] * stride + np.arange(stride)
        padded = np.append(numbers, len(self.space.terms))
        sums = self.weighted[padded[np.minimum(places, len(numbers))]].sum(axis=1)
        placed = sums[where.reshape(stretches.shape)].sum(axis=1)
        return placed / np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-12)

    def _candidates(self, numbers: np.ndarray, reachable: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Item, start and cosine of passages close to an item, which are as
        long as the item's own: other words around a short item would hide it."""
        part = None
        for length in np.unique(self.lengths[reachable]):
            chosen, stride = reachable[self.lengths[reachable] == length], max(1, length // PASSAGE_STRIDES)
            longest = max(len(self.items[i].words) for i in chosen)
            every = np.arange(0, max(1, len(numbers) - length + stride), stride)
            for block in range(0, len(every), 1_024):
                starts = every[block:block + 1_024]
                before = max(0, starts[0] - longest)
                stop = min(len(numbers), starts[-1] + length + longest)
                if part != (before, stop):
                    part, near = (before, stop), numbers[before:stop]
                    places_by_word = _places_by_word(near)
                enough = self._enough_around(near, places_by_word, starts - before, length, chosen)
                rows = np.flatnonzero(enough.any(axis=1))
                if not len(rows):
                    continue
                columns = np.flatnonzero(np.isin(self.owners, chosen))
                owners = np.searchsorted(chosen, self.owners[columns])
                # Unlike a matrix product, einsum starts no threads that compete with other tasks.
                cosines = np.einsum("ij,kj->ik", self._place(numbers, starts[rows], length, stride), self.placed[columns])
                for row, column in zip(*np.nonzero((cosines >= MIN_COSINE) & enough[rows][:, owners])):
                    yield int(chosen[owners[column]]), int(starts[rows[row]]), float(cosines[row, column])

    def leaks(self, text: str | None) -> Iterator[tuple[int, float, float, bool]]:
        """Item, cosine, share of words in order and whether the answer is there."""
        reachable = self._reachable(distinct_words(text))
        if not len(reachable):
            return
        words = text_words(text)
        best: dict[tuple[int, int], float] = {}
        for i, start, cosine in self._candidates(self.space.numbers(words), reachable):
            best[i, start] = max(best.get((i, start), 0.0), cosine)
        found: dict[int, tuple[float, float, bool]] = {}
        for (i, start), cosine in best.items():
            item = self.items[i]
            around = words[max(0, start - len(item.words)):start + int(self.lengths[i]) + len(item.words)]
            overlap = common_length(item.words, around) / len(item.words)
            answered = f" {' '.join(item.answer)} " in f" {' '.join(around)} "
            if len(item.words) < MIN_ITEM_WORDS and words != item.words:
                continue
            if overlap >= CLEAR_OVERLAP or overlap >= REWORDED_OVERLAP and answered:
                found[i] = max(found.get(i, (0.0, 0.0, False)), (overlap, cosine, answered))
        for i, (overlap, cosine, answered) in found.items():
            yield self.items[i].item_id, cosine, overlap, answered


def _item_words(items: DataFrame) -> list[str]:
    """The distinct words of all items. A vocabulary, it stops growing long before the items do."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = set()
        for batch in batches:
            found.update(*map(distinct_words, batch["text"].to_pylist()))
        yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], ["word"])

    return sorted(row["word"] for row in items.select("text").mapInArrow(distinct, "word string").distinct().collect())


def find_leaks(docs: DataFrame, benchmark: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Pairs of documents and the benchmark items they hold.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored. Returns one row per pair: ``doc_id``,
    ``text_hash`` (tells rows with one id apart), ``item_id``, ``cosine``,
    ``overlap`` (share of the item's words found in order) and
    ``answer_found``. Null and blank texts hold nothing and are held by none. An
    item of fewer than ``MIN_ITEM_WORDS`` words is held only by documents that
    say nothing else.

    One latent space serves all items. They are searched in blocks of about
    ``block_items``, which does not change the result.
    """
    items = benchmark.where(r"text rlike '\\w'").select(F.col("item_id").cast("long"), "text").distinct()
    blocks = max(1, -(-items.count() // block_items))
    terms = {word: i for i, word in enumerate(_item_words(items))}
    n, counts = _document_counts(docs, terms)
    greatest = np.log(n + 2)
    weights = np.maximum(greatest - np.log(np.r_[counts + 1, 1]), MIN_WEIGHT * greatest).astype(np.float32)
    space = latent_space(items, terms, weights) if terms else None
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        leaks = _block_leaks(docs, part, space)
        found = leaks if found is None else found.union(leaks)
    return found


def _block_leaks(docs: DataFrame, part: DataFrame, space: LatentSpace | None) -> DataFrame:
    items = [Item(row["item_id"], text_words(row["text"]), answer_of(row["text"]))
             for row in part.orderBy("item_id", "text").collect()]
    items = [item for item in items if item.words]
    shared = docs.sparkSession.sparkContext.broadcast(LeakFinder(space, items) if items else None)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, leaks = [], []
            for row, text in enumerate(batch["text"] if shared.value else ()):
                for leak in shared.value.leaks(text.as_py()):
                    rows.append(row)
                    leaks.append(leak)
            item_ids, cosines, overlaps, answered = zip(*leaks) if leaks else ((), (), (), ())
            chosen = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [chosen["doc_id"], chosen["text_hash"], pa.array(item_ids, pa.int64()),
                 pa.array(cosines, pa.float64()), pa.array(overlaps, pa.float64()),
                 pa.array(answered, pa.bool_())],
                ["doc_id", "text_hash", "item_id", "cosine", "overlap", "answer_found"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        searched, "doc_id long, text_hash long, item_id long, cosine double, overlap double, answer_found boolean")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    leaks = find_leaks(docs, benchmark).select(
        row_key(F.col("doc_id")).alias("leak_key"), F.col("text_hash").alias("leak_hash")).distinct()
    leaks = WorkTables(docs.sparkSession, "leaks").store(leaks, "leaks")
    same = (row_key(docs["doc_id"]) == leaks["leak_key"]) & (F.xxhash64(docs["text"]) == leaks["leak_hash"])
    return docs.join(leaks, same, "left_anti")
