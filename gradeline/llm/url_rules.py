"""URL filtering by listed rules and by token combinations learned from labels."""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeline.sources.tables import WorkTables


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str


BAD = "label:bad"


def url_host(url: Column) -> Column:
    """The host after the first ``://`` with A-Z in lower case, or empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path after the host, up to a query or fragment, or empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    mark = F.instr(url, "://")
    return F.coalesce(F.when(mark > 0, url.substr(mark + 3, F.length(url))), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Host labels, path segments and query names, each once."""
    tagged = lambda tag, parts: F.transform(
        F.filter(parts, lambda part: part != ""), lambda part: F.concat(F.lit(tag), part))
    query = F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), F.lit(1))
    return F.array_sort(F.array_distinct(F.concat(
        tagged("host:", F.split(url_host(url), r"\.")), tagged("path:", F.split(url_path(url), "/")),
        tagged("query:", F.coalesce(query, F.array().cast("array<string>"))))))


class MinedRules(NamedTuple):
    """``rules`` and the ``tokens`` that their tokens stand for."""

    rules: DataFrame
    tokens: DataFrame


def _companions(items: DataFrame, least: float) -> DataFrame:
    """For each ``token`` on at least so many pages, the token that ``stands`` for it.

    Tokens that always occur together are one to a rule, and listing all their
    subsets would take exponential time. Equal counts and equal sums of two URL
    hashes show that tokens have the same pages.
    """
    hashes = {f"sum_{salt}": F.sum(F.xxhash64(F.lit(salt), "url").cast("decimal(20,0)")) for salt in range(2)}
    pages = items.select("url", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("pages"), *(total.alias(name) for name, total in hashes.items()))
    together = Window.partitionBy("pages", *hashes)
    return pages.where(F.col("pages") >= least).select("token", F.min("token").over(together).alias("stands"))


def _stand_ins(rows: DataFrame, tokens: DataFrame) -> DataFrame:
    """``rows`` with each of ``tokens`` replaced by what stands for it, and others left out.

    Only frequent tokens have stand-ins. A page has few tokens, so there are few such.
    """
    known = tokens.agg(F.map_from_entries(F.collect_set(F.struct("token", "stands"))).alias("known"))
    named = F.transform("tokens", lambda token: F.col("known")[token])
    return rows.crossJoin(F.broadcast(known)).withColumn("tokens", F.array_sort(F.array_distinct(
        F.filter(named, lambda token: token.isNotNull())))).drop("known")


def mine_rules(labelled: DataFrame, min_support: float = 0.002, min_pages: int = 20,
               min_confidence: float = 0.5) -> MinedRules:
    """Token combinations that foretell a bad page.

    A rule needs ``min_support`` of the labelled pages and ``min_pages`` in
    number, so that a few pages of a small table do not make rules.

    ``labelled`` has ``url`` and boolean ``bad``. The rules have ``rule``
    (tokens), ``confidence`` and ``token``, the rarest token of the rule, under
    which the inverted index lists it. Of tokens that always occur together one
    stands for all, and any of them fulfils a rule.
    """
    pages = labelled.where("url is not null and bad is not null").select(
        "url", "bad", url_tokens(F.col("url")).alias("tokens"))
    n = max(1, pages.count())
    support = min(1.0, max(min_support, min_pages / n))
    tokens = WorkTables(labelled.sparkSession, "url-rules").store(_companions(pages, support * n), "tokens")
    label = F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>"))
    items = _stand_ins(pages, tokens).select(F.concat("tokens", label).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(items)
    counts = model.freqItemsets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("token"), "freq")
    rules = model.associationRules.where(F.array_contains("consequent", BAD)).select(
        F.col("antecedent").alias("rule"), "confidence")
    listed = (
        rules.withColumn("token", F.explode("rule")).join(counts, "token")
        .groupBy("rule").agg(F.max("confidence").alias("confidence"),
                             F.min(F.struct("freq", "token"))["token"].alias("token")))
    return MinedRules(WorkTables(labelled.sparkSession, "url-rules").store(listed, "rules"), tokens)


def judge_urls(pages: DataFrame, mined: MinedRules, rules: list[UrlRule]) -> DataFrame:
    """Verdict for each page's URL.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. A
    listed rule fits its host, all subdomains and every path that starts with
    its path; the longest fitting rule decides. Otherwise a page is blocked if
    all tokens of a rule in ``mined`` (see ``mine_rules``) occur in its URL. Returns one row per input row:
    ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict``
    and ``confidence`` of the mined rule. A null URL, or one without ``://``,
    has an empty host and path and is allowed.
    """
    judged = pages.select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
        F.coalesce(url_tokens(F.col("url")), F.array().cast("array<string>")).alias("tokens"))

    # Most tokens, such as page numbers, are in no rule. Without them few combinations are left.
    telling = mined.rules.select(F.explode("rule").alias("stands")).distinct()
    judged = _stand_ins(judged, mined.tokens.join(telling, "stands"))
    combinations = judged.select("tokens").distinct()
    blocked = (
        combinations.withColumn("token", F.explode("tokens")).join(mined.rules, "token")
        .where(F.size(F.array_except("rule", "tokens")) == 0)
        .groupBy("tokens").agg(F.max("confidence").alias("confidence")))

    def fits(rule: UrlRule) -> Column:
        inside = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        return inside & F.col("path").startswith(rule.path)

    longest = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    listed = F.coalesce(*(F.when(fits(rule), F.struct(
        F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))
        for rule in longest))
    mined_verdict = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    return judged.join(blocked, "tokens", "left").withColumn("listed", listed).select(
        "page_id", "host", "path", F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", mined_verdict).alias("verdict"), "confidence")
