"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language
has one zstandard dictionary of raw sample text; a text goes to the language
whose dictionary gives the smallest encoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The dictionaries are fitted on a bounded sample of the labelled texts: so
#: many distinct texts of each language, and so many characters of each.
SAMPLE_TEXTS = 200
SAMPLE_CHARS = 1_000
#: Parts of a language's texts among which the sample is sought in parallel.
SLOTS = 16
#: All dictionaries are cut to one size: a longer one costs more bits a match.
DICTIONARY_BYTES = 120_000
#: Texts are encoded in blocks, so that the dictionary counts in all of them.
BLOCK_BYTES = 8_192
LEVEL = 6
LEAST_MATCH = 3
#: Bytes saved per 100 against the second language, below which no language is accepted.
MIN_MARGIN = 1.0
UNKNOWN = "und"


def learn_dictionaries(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS,
                       sample_chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Sample text of each language in ``labelled`` (``text``, ``lang``), most
    frequent language first.

    The sample holds the texts with the smallest hashes, each once however
    often it is repeated. Null texts and languages are left out.
    """
    known = labelled.where("text is not null and lang is not null").select(
        "lang", "text", F.xxhash64("text").alias("hash"))

    def least(texts: DataFrame, *group: str) -> DataFrame:
        turn = F.row_number().over(Window.partitionBy(*group).orderBy("hash"))
        return texts.withColumn("turn", turn).where(F.col("turn") <= sample_texts).drop("turn")

    # Most texts may be in one language: the least of each slot are found first.
    slotted = known.select("lang", "hash").distinct().withColumn("slot", F.pmod("hash", F.lit(SLOTS)))
    chosen = least(least(slotted, "lang", "slot"), "lang").drop("slot")
    start = F.pmod("hash", F.greatest(F.length("text") - sample_chars, F.lit(0)) + 1).cast("int") + 1
    excerpts = known.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "hash").agg(
        F.min(F.lower(F.col("text").substr(start, F.lit(sample_chars)))).alias("excerpt"))
    by_count = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    samples: dict[str, list[str]] = {row["lang"]: [] for row in by_count}
    for row in excerpts.orderBy("lang", "hash").collect():
        samples[row["lang"]].append(row["excerpt"])
    return {lang: "\n".join(texts).encode()[:DICTIONARY_BYTES] for lang, texts in samples.items()}


class CompressionClassifier:
    def __init__(self, dictionaries: dict[str, bytes]):
        self.encoders = []
        for lang, sample in dictionaries.items():
            settings = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, source_size=BLOCK_BYTES, dict_size=len(sample), min_match=LEAST_MATCH,
                write_content_size=False, write_dict_id=False)
            dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            self.encoders.append((lang, zstandard.ZstdCompressor(
                compression_params=settings, dict_data=dictionary)))

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability and whether its margin is wide enough.

        A code that is ``n`` bits shorter stands for odds of ``2**n``; the odds
        are taken per kilobyte, as neighbouring words are not independent.
        """
        if not self.encoders or text is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        data = text.lower().encode()
        blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = sorted(
            ((sum(len(encoder.compress(block)) for block in blocks), lang)
             for lang, encoder in self.encoders), key=itemgetter(0))
        least, best = sizes[0]
        scale = min(1.0, 1_024 / len(data))
        score = 1 / sum(2.0 ** (-(size - least) * scale) for size, _ in sizes)
        clear = len(sizes) == 1 or 100 * (sizes[1][0] - least) >= MIN_MARGIN * sizes[1][0]
        return best, score, clear


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """The language of each document's whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``nearest`` (the language of the
    smallest encoding; ``und`` for a null text, one without letters, or no
    dictionaries), ``score`` (0 to 1) and ``lang``, which is null where the
    margin to the second language is too narrow to trust. Ties go to the
    language first in ``dictionaries``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def classified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = CompressionClassifier(shared.value)
        for batch in batches:
            found = [classifier.classify(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([lang for lang, _, _ in found], pa.string()),
                pa.array([score for _, score, _ in found], pa.float64()),
                pa.array([lang if clear else None for lang, _, clear in found], pa.string()),
            ], ["doc_id", "nearest", "score", "lang"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        classified, "doc_id long, nearest string, score double, lang string")
