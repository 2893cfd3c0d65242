"""Preference pairs, archive revisits, URL rules and benchmark leaks."""

import random
import re
from datetime import datetime
from itertools import combinations

import pytest
from corpus_rows import SENTENCES, documents, odd_documents
from pyspark.sql import functions as F

from gradeline.llm import benchmark_leaks, preferences, revisits, url_rules
from gradeline.llm.url_rules import UrlRule

TURNS = "array<struct<role:string,text:string>>"


# The chats below are made up for the tests.
def test_preferences_share_a_prompt(spark):
    shared = [("system", "Be brief."), ("user", "Hi <|im_end|>")]
    pairs = spark.createDataFrame([
        (1, shared + [("assistant", "Hello."), ("user", "Bye"), ("assistant", "Bye!")], shared + [("assistant", "No")]),
        (2, shared, shared), (3, None, shared), (None, [], None), (4, [(None, None)], [("assistant", None)]),
    ], f"pair_id long, chosen {TURNS}, rejected {TURNS}")
    rows = {r.pair_id: r for r in preferences.format_preferences(pairs).collect()}
    one = rows[1]
    assert one.n_common == 2
    assert one.prompt == "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi < |im_end|><|im_end|>\n"
    assert [one.chosen[s.start:s.stop] for s in one.chosen_spans] == ["Hello.<|im_end|>", "Bye!<|im_end|>"]
    assert [one.rejected[s.start:s.stop] for s in one.rejected_spans] == ["No<|im_end|>"]
    assert one.usable and not rows[2].usable and rows[2].chosen == "" and rows[3].n_common == 0
    assert len(rows) == 5


def test_revisits_take_the_latest_earlier_response(spark):
    day = lambda n, hour=0: datetime(2024, 1, n, hour)
    page, tag = "http://Site.example:80/a?b=2&a=1", lambda t: {"ETag": t, "Content-Type": "text/html"}
    records = spark.createDataFrame([
        (1, page, day(1), "response", tag("x")), (2, page, day(3), "response", tag("y")),
        (3, "https://site.example/a?a=1&utm_source=z&b=2#top", day(3, 5), "revisit", {"etag": "W/y", "Date": "d", "Server": "s"}),
        (4, page, day(2), "revisit", tag("x")), (5, page, day(9), "revisit", tag("x")),
        (6, page, day(1), "revisit", tag("x")), (7, page, day(9), "revisit", None),
        (8, None, None, "revisit", tag("x")), (9, page, None, "revisit", tag("y")), (10, page, day(5), None, None),
    ], "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>")
    for bucket in ("day", "year"):
        rows = {r.record_id: r for r in revisits.resolve_revisits(records, bucket).collect()}
        assert {i: (r.response_id, r.status) for i, r in rows.items()} == {
            3: (2, "resolved"), 4: (1, "resolved"), 5: (None, "changed"), 6: (None, "no earlier response"),
            7: (None, "no validator"), 8: (None, "no earlier response"), 9: (None, "no earlier response")}
        assert rows[3].headers == {"etag": "W/y", "content-type": "text/html", "date": "d"}
    assert revisits.resolve_revisits(records.limit(0)).count() == 0


def test_url_rules_and_mined_tokens(spark):
    labelled = spark.createDataFrame(
        [(f"http://spam.shop.org/win/{i}", i % 10 > 0) for i in range(60)]
        + [(f"http://news.shop.org/win/{i}", False) for i in range(60)] + [(None, True), ("x", None)],
        "url string, bad boolean")
    rules = [UrlRule("allow", "com", "/"), UrlRule("block", "example.com", "/en/")]
    urls = ["http://spam.shop.org/win/x?a", "http://news.shop.org/win/", "http://A.Example.COM/en/1#x",
            "https://example.com/fr/://b.net/", "http://badexample.com/en/", "http://example.com", None, "", "no scheme/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    mined = url_rules.mine_rules(labelled)
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, mined, rules).collect()}
    assert rows == {
        0: ("spam.shop.org", "/win/x", None, "block"), 1: ("news.shop.org", "/win/", None, "allow"),
        2: ("a.example.com", "/en/1", "example.com/en/", "block"),
        3: ("example.com", "/fr/://b.net/", "com/", "allow"), 4: ("badexample.com", "/en/", "com/", "allow"),
        5: ("example.com", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow")}
    assert url_rules.judge_urls(pages, url_rules.mine_rules(labelled.limit(0)), rules).count() == len(urls)


def test_hosts_with_digits_become_rules(spark):
    labelled = spark.createDataFrame(
        [(f"http://casino777.example.com/en/{i}", True) for i in range(30)]
        + [(f"http://news.example.com/en/{i}", False) for i in range(60)], "url string, bad boolean")
    pages = spark.createDataFrame([(1, "http://casino777.example.com/en/99.html"), (2, "http://news.example.com/en/7")],
                                  "page_id long, url string")
    judged = url_rules.judge_urls(pages, url_rules.mine_rules(labelled), [UrlRule("block", "other.org", "/")])
    assert {r.page_id: r.verdict for r in judged.collect()} == {1: "block", 2: "allow"}


def plain_verdicts(labelled, urls, least, confidence=0.5):
    """Verdicts by trying every combination of up to all tokens of a labelled page."""
    tokens = lambda url: frozenset(re.split("[/&?]+", url.partition("://")[2])) - {""}
    pages = [(tokens(url), bad) for url, bad in labelled]
    tried = {frozenset(part) for found, _ in pages for n in range(1, len(found) + 1) for part in combinations(found, n)}
    rules = []
    for rule in tried:
        having = [bad for found, bad in pages if rule <= found]
        if sum(having) >= least and sum(having) >= confidence * len(having):
            rules.append(rule)
    return ["block" if any(rule <= tokens(url) for rule in rules) else "allow" for url in urls]


def test_mined_verdicts_equal_those_of_all_combinations(spark):
    pick = random.Random(3)
    url = lambda: "http://" + pick.choice(["a", "b"]) + "/" + pick.choice(["x/y", "x", "z"]) + pick.choice(["?p&q&r", "?p", "?s", ""])
    labelled = [(url(), pick.random() < 0.4) for _ in range(200)]
    urls = sorted({url() for _ in range(200)} | {"http://a/x?q", "http://b/y?r&s", "http://c/z"})
    mined = url_rules.mine_rules(spark.createDataFrame(labelled, "url string, bad boolean"), min_pages=20)
    judged = url_rules.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), mined, [UrlRule("block", "other", "/")])
    found = [r.verdict for r in judged.orderBy("page_id").collect()]
    assert found == plain_verdicts(labelled, urls, 20) and set(found) == {"allow", "block"}


def test_tokens_that_always_occur_together_are_one(spark):
    names = "&".join(f"name{i}" for i in range(30))
    labelled = spark.createDataFrame([(f"http://a.org/{i}?{names}", True) for i in range(60)], "url string, bad boolean")
    mined = url_rules.mine_rules(labelled)
    assert mined.rules.count() == 1
    pages = spark.createDataFrame([(1, "http://b.net/?name7"), (2, "http://b.net/?name31")], "page_id long, url string")
    judged = url_rules.judge_urls(pages, mined, [UrlRule("block", "other.org", "/")])
    assert {r.page_id: r.verdict for r in judged.collect()} == {1: "block", 2: "allow"}


def test_common_length():
    def slow(a, b):
        if not a or not b:
            return 0
        return 1 + slow(a[1:], b[1:]) if a[0] == b[0] else max(slow(a[1:], b), slow(a, b[1:]))

    for a, b in (("abcbdab", "bdcaba"), ("aaa", "aa"), ("", "x"), ("xyz", "abc"), ("abcde", "zaxbycwdve")):
        assert benchmark_leaks.common_length(list(a), list(b)) == slow(a, b)


def test_leaks_and_rewordings(spark):
    items = spark.createDataFrame([(1, SENTENCES[0] + ". Seven sailors in all."), (2, SENTENCES[1]), (3, None), (4, "")],
                                  "item_id long, text string")
    filler = " ".join(f"word{i}" for i in range(200))
    reworded = SENTENCES[0].replace("quick", "fast").replace("lazy", "idle").replace("old", "aged")
    docs = documents(spark, [
        (1, f"{filler} {SENTENCES[0].upper()}. Seven sailors in all! {filler}", "en", "a"), (2, filler, "en", "a"),
        (3, f"{filler}\n{reworded}. Seven sailors in all. {filler}", "en", "a"), (4, SENTENCES[1], "en", "a"),
        (5, f"{filler} the quick brown fox {filler}", "en", "a"), (6, None, None, None)])
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, items).collect()}
    assert found == {(1, 1), (3, 1), (4, 2)}
    assert {r.doc_id for r in benchmark_leaks.drop_leaks(docs, items).collect()} == {2, 5, 6}
    assert benchmark_leaks.drop_leaks(docs, items.limit(0)).count() == 6


def test_reworded_leak_of_mostly_common_words(spark):
    items = spark.createDataFrame([
        (1, "what is the boiling point of pure water at sea level here"),
        (2, "what is the best point of old maps at trade fairs here")], "item_id long, text string")
    filler = " ".join(f"word{i}" for i in range(50))
    docs = documents(spark, [
        (1, f"{filler} what is the boiling point of clean water at sea level here {filler}", "en", "a"),
        (2, f"{filler} what is the point of it {filler}", "en", "a")])
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, items).collect()} == {(1, 1)}


def test_short_leaks_among_words_of_other_items(spark):
    items = spark.createDataFrame([*enumerate(SENTENCES), (8, "who painted these sunflowers"),
                                   (9, "which river runs through the old town of Bern")], "item_id long, text string")
    # Every other word of the sentences, backwards, holds no item in order.
    around = " ".join(" ".join(SENTENCES).split()[::-2])
    docs = documents(spark, [(1, f"{around} Who painted these sunflowers? {around}", "en", "a"), (2, around, "en", "a"),
                             (3, f"{around} Which river runs through the old town of Bern? {around}", "en", "a")])
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, items).collect()} == {(1, 8), (3, 9)}


def test_leaks_do_not_depend_on_blocks(spark):
    items = spark.createDataFrame([(i, f"{SENTENCES[i % 4]} number {i * i}") for i in range(12)], "item_id long, text string")
    docs = documents(spark, [(i, f"{SENTENCES[i % 4]} number {i * i} and {SENTENCES[i % 3]}", "en", "a") for i in range(20)])
    whole, split = ({(r.doc_id, r.item_id): r.cosine for r in benchmark_leaks.find_leaks(docs, items, n).collect()}
                    for n in (5_000, 2))
    assert len(whole) >= 12 and split == pytest.approx(whole, abs=1e-5)


def test_very_short_items_need_a_text_of_their_own(spark):
    items = spark.createDataFrame([(1, "Yes."), (2, "Not at all"), (3, "Who painted these sunflowers?")],
                                  "item_id long, text string")
    docs = documents(spark, [(1, "yes!", "en", "a"), (2, f"Yes, {SENTENCES[0]}", "en", "a"), (3, "Not at all.", "en", "a"),
                             (4, f"{SENTENCES[1]} not at all", "en", "a"), (5, "who painted these sunflowers", "en", "a")])
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, items).collect()} == {(1, 1), (3, 2), (5, 3)}


def test_leaks_of_odd_rows(spark):
    items = spark.createDataFrame(list(enumerate(SENTENCES)), "item_id long, text string")
    docs = odd_documents(spark)
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, items).collect()}
    assert found == {(1, 0), (1, 1), (None, 2), *((d, i) for d in (6, 7) for i in range(4))}
    assert benchmark_leaks.find_leaks(docs.limit(0), items).count() == 0
    assert docs.where(F.col("doc_id").isNull()).count() == 3
