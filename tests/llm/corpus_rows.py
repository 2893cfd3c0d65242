"""Small document tables for the corpus tests. All texts are made up."""

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, count long, key string, start long"
SENTENCES = [
    "the quick brown fox jumps over the lazy dog while seven old sailors count the stars",
    "several patient gardeners water their tomatoes before the morning sun gets too strong",
    "a narrow road climbs past the mill and ends beside the ruins of an abandoned chapel",
    "our neighbour repairs clocks and sells them at the market on the first day of spring",
]


def documents(spark, rows):
    """``rows`` are ``(doc_id, text, lang, source)``. The other columns share
    names with columns that operators use inside."""
    return spark.createDataFrame([(*row, 7, "x", 1) for row in rows], SCHEMA)


def odd_documents(spark):
    """Nulls in every column, blank, short and very long texts, repeated rows."""
    long_text = " ".join(f"{SENTENCES[i % 4]} {i}" for i in range(3_000))
    rows = [
        (1, SENTENCES[0], "en", "a"), (1, SENTENCES[0], "en", "a"), (1, SENTENCES[1], None, "a"),
        (2, None, "en", "a"), (3, "", None, None), (4, " \t\n", "en", None), (5, "word", "en", "b"),
        (None, SENTENCES[2], "en", "b"), (None, None, None, None), (6, long_text, "en", "b"),
        (7, long_text, "en", "c"), (8, "über \U0001f600 " * 30, "de", "c"),
    ]
    return documents(spark, rows).unionByName(
        documents(spark, rows[:1]).select(*(F.lit(None).cast(t).alias(c) for c, t in
                                            documents(spark, rows[:1]).dtypes)))
