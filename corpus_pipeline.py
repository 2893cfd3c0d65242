"""Turn raw documents into a training corpus, stage by stage.

Each stage reads what the one before it wrote. Low-quality texts go, one of
each group of near-duplicates stays, documents with benchmark passages go,
credentials are masked, and sources are mixed to their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeline.llm.benchmark_leaks import drop_leaks
from gradeline.llm.common import corpus_table
from gradeline.llm.mixing import mixed_documents
from gradeline.llm.quality import drop_low_quality
from gradeline.llm.secrets import mask_secrets
from gradeline.llm.simhash import drop_near_duplicates
from gradeline.sources.tables import WorkTables


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_leaks(docs, corpus_table(spark, sf_dir, "benchmark"))


def secret_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mask_secrets(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret masking", secret_masking),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The finished corpus: each document as often as the mix takes it."""
    tables = WorkTables(spark, "corpus")
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
