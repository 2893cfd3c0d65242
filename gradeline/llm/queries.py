"""Corpus jobs over the tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeline.llm import fingerprints, language, mixing, quality, repeats, secrets, simhash, url_rules
from gradeline.llm.benchmark_leaks import find_leaks
from gradeline.llm.common import corpus_table
from gradeline.llm.url_rules import UrlRule
from gradeline.sources.tables import WorkTables

#: Hosts and paths that are allowed or blocked whatever the labels say.
URL_RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of sources weighted 1, 2, 3 in turn takes of each document."""
    docs = corpus_table(spark, data_dir, "documents")
    sized = WorkTables(spark, "mixing").store(
        docs.select("doc_id", "source", "lang", mixing.word_count(F.col("text")).alias("size")), "sizes")
    return mixing.mix_sources(sized).select(
        "row.doc_id", "row.size", "source_size", "target",
        (F.col("copies") * F.col("row.size")).alias("taken"), "row.source", "copies", "rate")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from four fifths of the labelled ones."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    dictionaries = language.learn_dictionaries(docs.where(~held_out))
    return language.identify_language(docs, dictionaries).select(
        "doc_id", held_out.alias("held_out"), F.col("nearest").alias("lang_pred"), "score",
        F.col("lang").isNotNull().alias("clear"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in each document, as counts and joined spans."""
    found = secrets.secret_spans(corpus_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda span: span["kind"] < len(secrets.STRONG))
    count = lambda number: F.size(F.filter("spans", lambda span: span["kind"] == number)).cast("long")
    return found.select(
        "doc_id", *(count(i).alias(f"n_{kind.name}") for i, kind in enumerate(secrets.STRONG)),
        F.sha2(secrets.joined_spans(base), 256).alias("base_sha256"),
        secrets.joined_spans(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of each document."""
    return quality.judge_quality(corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of documents and the benchmark items they hold."""
    return find_leaks(corpus_table(spark, data_dir, "documents"),
                      corpus_table(spark, data_dir, "benchmark")).drop("text_hash")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 100-byte strings seen earlier."""
    kept = repeats.remove_repeats(corpus_table(spark, data_dir, "documents"), length=100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = simhash.simhash_groups(corpus_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", _hex(F.col("fp")).alias("fingerprint"), "component_id")


def _hex(number: Column) -> Column:
    return F.lower(F.lpad(F.hex(number), 16, "0"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on each page's URL. The number that ends a page's path is the
    document it shows, whose labels the token rules are mined from."""
    pages, labels = corpus_table(spark, data_dir, "pages"), corpus_table(spark, data_dir, "labels")
    shown = F.regexp_extract(url_rules.url_path(F.col("url")), r"/(\d{1,18})[^/\d]*/?$", 1)
    labelled = pages.select("url", shown.try_cast("bigint").alias("doc_id"))
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    mined = url_rules.mine_rules(
        labelled.join(labels.select("doc_id", bad.alias("bad")), "doc_id").select("url", "bad"))
    return url_rules.judge_urls(pages, mined, URL_RULES)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, and how far it recognises the document
    after half of its text was replaced by the next one's."""
    return fingerprints.compare_edited(corpus_table(spark, data_dir, "documents"))
