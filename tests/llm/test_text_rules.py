"""Quality, secrets, language and mixing on small made-up texts."""

import math
import re
from collections import Counter

import pytest
from corpus_rows import SENTENCES, documents, odd_documents
from pyspark.sql import functions as F

from gradeline.llm import language, mixing, quality, secrets
from gradeline.sources.tables import WorkTables


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_quality_measures(spark):
    texts = ["", "a b c d e", "a b c d e f " * 3, "a a a a a a", "a b c d e a b c d e", "x\nx\n x\n\n\n&| #",
             "\n".join(SENTENCES * 2), "tab\tfeed\x0cline\x0b<>\r\n" * 4]
    got = quality.judge_quality(documents(spark, [(i, t, "en", "a") for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} == {
        i: measures(t) for i, t in enumerate(texts)}


def test_quality_limits_follow_the_group(spark):
    """Symbols that are usual in one source are not held against its texts."""
    plain = [(i, f"{SENTENCES[i % 4]} {i}", "en", "prose") for i in range(150)]
    code = [(200 + i, f"{SENTENCES[i % 4]} {i}".replace(" ", " #"), "en", "code") for i in range(150)]
    odd = (999, SENTENCES[0].replace(" ", " #"), "en", "prose")
    kept = {r.doc_id for r in quality.drop_low_quality(documents(spark, [*plain, *code, odd])).collect()}
    assert kept == {row[0] for row in plain + code}


# The credentials below are made up for the tests.
def test_secret_spans(spark):
    access = "AKIA" + "B2" * 8
    texts = {
        1: f"key {access} and password = 'hunter2hunter2'",
        2: "token=abc secret=token: abcdefgh9",
        3: "\U0001f600 " + "0123456789abcdef" * 2,
        4: "qX7" + "aB3" * 8 + " stands alone at https://db.example.com/x",
        5: "user=alice99 qX7" + "aB3" * 8 + " https://db.example.com/x",
        6: "user=alice99" + " far" * 200 + " qX7" + "aB3" * 8,
        7: "qX7" + "aB3" * 105 + " user=alice99",
        8: "user=alice99" + " " * 301 + "qX7" + "aB3" * 8, 9: "user=alice99" + " " * 300 + "qX7" + "aB3" * 8,
    }
    docs = documents(spark, [(i, t, "en", "a") for i, t in texts.items()])
    rows = {r.doc_id: r.spans for r in secrets.secret_spans(docs).collect()}
    found = {i: [(secrets.KINDS[s.kind].name, texts[i][s.start:s.stop]) for s in spans] for i, spans in rows.items()}
    assert found == {
        1: [("access", access), ("assign", "password = 'hunter2hunter2")],
        2: [], 3: [("hex", "0123456789abcdef" * 2)], 4: [],
        5: [("login", "user=alice99"), ("opaque", "qX7" + "aB3" * 8), ("endpoint", "https://db.example.com/x")],
        6: [], 7: [("opaque", "qX7" + "aB3" * 105), ("login", "user=alice99")], 8: [],
        9: [("login", "user=alice99"), ("opaque", "qX7" + "aB3" * 8)],
    }
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert masked[1] == "key [SECRET] and [SECRET]'"
    assert masked[5] == "[SECRET] [SECRET] [SECRET]"
    assert masked[4] == texts[4]


def test_language_of_held_out_texts(spark):
    """Two invented languages with different syllables."""
    def text(i, syllables):
        return " ".join(syllables[i * k % len(syllables)] + syllables[k % len(syllables)] for k in range(1, 60))

    tongues = {"aa": ["lo", "mi", "ta", "re", "nu"], "bb": ["grk", "zst", "pfl", "xch", "dvor"]}
    rows = [(i, text(i, s), lang, "a") for lang, s in tongues.items() for i in range(1, 40)]
    dictionaries = language.learn_dictionaries(documents(spark, [r for r in rows if r[0] < 30]))
    held_out = [(n, r[1], r[2], "a") for n, r in enumerate(rows) if r[0] >= 30]
    got = language.identify_language(documents(spark, held_out), dictionaries).collect()
    assert {r.doc_id: r.nearest for r in got} == {r[0]: r[2] for r in held_out}
    assert all(0 <= r.score <= 1 for r in got)
    signs = documents(spark, [(1, "\u00bd \u2461 7_", None, None), (2, "\u00bd mita", None, None)])
    assert [r.nearest == "und" for r in language.identify_language(signs, dictionaries).orderBy("doc_id").collect()] == [
        True, False]


def test_mix_meets_targets(spark):
    sizes = {"a": 40, "b": 30, "c": 2, None: 5}
    rows = [(i, " ".join(["w"] * (1 + i % 37)), ["en", "de", None][i % 3], source)
            for source, n in sizes.items() for i in range(n * 10)]
    docs = documents(spark, rows).withColumn("size", mixing.word_count(F.col("text")))
    got = mixing.mix_sources(docs).select("row.*", "source_size", "target", "copies").toPandas()
    assert len(got) == len(rows) and got["copies"].between(0, 3).all()
    by_source = got.assign(taken=got["size"] * got["copies"], source=got["source"].fillna("-")).groupby("source")
    words, target = by_source["size"].sum(), by_source["target"].first()
    assert target.sum() == pytest.approx(words.sum())
    # Weights by code point, null last: a 1, b 2, c 3, null 1. The last two cannot take their share.
    assert (target["c"], target["-"]) == (3 * words["c"], 3 * words["-"])
    rest = (words.sum() - target["c"] - target["-"]) / 3
    assert [target["a"], target["b"]] == pytest.approx([rest, 2 * rest])
    assert ((by_source["taken"].sum() - target).abs() <= 40).all()


def test_mix_of_sources_in_one_language(spark):
    sizes = [("a", "fr", 10), ("b", "fr", 90), ("c", "en", 44)]
    docs = spark.createDataFrame([(i, source, lang, 1) for source, lang, n in sizes for i in range(n)],
                                 "doc_id long, source string, lang string, size long")
    got = mixing.mix_sources(docs).groupBy("row.source").agg(F.sum("copies").alias("words"), F.max("copies").alias("most"))
    rows = {r.source: r for r in got.collect()}
    assert {source: r.words for source, r in rows.items()} == {"a": 24, "b": 48, "c": 72}
    assert max(r.most for r in rows.values()) <= 3


def plain_rates(words, targets, max_copies):
    """Rates by solving languages and sources in turn, each by halving intervals."""
    def solved(gap):
        low, high = -60.0, 60.0
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (low, middle) if gap(middle) > 0 else (middle, high)
        return low

    sources, langs = ({key[i] for key in words} for i in (0, 1))
    rate = lambda a, b: min(max_copies, math.exp(a + b))
    total = {lang: sum(n for (_, l), n in words.items() if l == lang) for lang in langs}
    a, b = dict.fromkeys(sources, 0.0), dict.fromkeys(langs, 0.0)
    for _ in range(250):
        a = {s: solved(lambda x: sum(n * rate(x, b[l]) for (own, l), n in words.items() if own == s) - targets[s]) for s in sources}
        b = {l: solved(lambda x: sum(n * rate(a[s], x) for (s, own), n in words.items() if own == l)
                       + mixing.LANG_SLACK * total[l] * x - total[l]) for l in langs}
    return {(s, l): rate(a[s], b[l]) for s, l in words}


def test_rates_solve_the_balance_where_sources_and_languages_coincide(spark):
    """Each source has nearly all of one language, so no small step settles the balance."""
    words = {("a", "en"): 10_000, ("b", "de"): 90_000, ("b", "en"): 500, ("c", None): 44_000, ("c", "en"): 7, (None, "fr"): 200_000}
    sizes = {source: sum(n for (own, _), n in words.items() if own == source) for source in ("a", "b", "c", None)}
    targets = {"a": 2.9 * sizes["a"], "b": 1.7 * sizes["b"], "c": 2.0 * sizes["c"], None: 0.3 * sizes[None]}
    rates = mixing.balanced_rates(
        spark.createDataFrame([(*key, n) for key, n in words.items()], "source string, lang string, words long"),
        spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "source string, source_size long, target double"),
        WorkTables(spark, "mixing-test"), 3).collect()
    assert {(r.source, r.lang): r.rate for r in rates} == pytest.approx(plain_rates(words, targets, 3), abs=2e-3)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    n = docs.count()
    for judged in (quality.judge_quality(docs), secrets.secret_spans(docs), secrets.mask_secrets(docs),
                   language.identify_language(docs, language.learn_dictionaries(docs)),
                   language.identify_language(docs, {})):
        assert judged.count() == n
    assert {r.nearest for r in language.identify_language(docs, {"en": b"the"}).where("doc_id in (2, 3, 4)").collect()} == {"und"}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == [*docs.columns, "copy"] == mixing.mixed_documents(mixed).columns
    empty = docs.limit(0)
    assert quality.drop_low_quality(empty).count() == secrets.mask_secrets(empty).count() == 0
    assert mixing.mixed_documents(empty).count() == 0
    assert language.learn_dictionaries(empty) == {}
