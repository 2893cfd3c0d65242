"""Credentials in text, and the weaker parts that only count together.

Some strings are secrets on sight: a value assigned to a password or token, an
access key, a long run of hexadecimal digits. An account name, an opaque token
or a service address is harmless alone. Such weak parts are reported only
where the parts that complete a credential stand close by.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeline.llm.common import let, row_key
from gradeline.sources.tables import WorkTables


class Kind(NamedTuple):
    name: str
    pattern: str
    least: int
    #: The group whose length must reach ``least``.
    group: int = 0
    #: Every match holds one of these; texts without them need no search.
    needs: tuple[str, ...] = ()


STRONG = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2, (":", "=")),
    Kind("access", r"AKIA[A-Z0-9]{12,}", 16, 0, ("AKIA",)),
    Kind("hex", r"[0-9a-f]{32,}", 32),
)
WEAK = (
    Kind("login", r"""(?i)\b(?:user|username|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._+-]+""", 6, 0, (":", "=")),
    Kind("opaque", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{20})(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}", 20),
    Kind("endpoint", r"""(?i)\b(?:https?|postgres|mysql|redis|amqp|mongodb)://[^\x20\x09-\x0D"'<>]+""", 10, 0, ("://",)),
)
KINDS = (*STRONG, *WEAK)
SECRETS, IDENTIFIERS = ("assign", "hex", "opaque"), ("access", "login")
#: Parts belong together with at most this many code points between them.
SCOPE = 300
MASK = "[SECRET]"


def _found(text: Column, number: int, kind: Kind) -> Column:
    """Matches of one kind: their order, length and the gap before each."""
    def placed(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, kind.pattern, -1))
        return let(gaps, lambda gap: F.transform(matches, lambda match, i: F.struct(
            F.lit(number).alias("kind"), i.alias("turn"),
            F.length(F.get(gap, i)).cast("long").alias("gap"),
            F.length(match).cast("long").alias("size"),
            (F.length(F.regexp_extract(match, kind.pattern, kind.group) if kind.group else match)
             >= kind.least).alias("valid"))))

    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    if kind.needs:
        matches = F.when(reduce(or_, map(text.contains, kind.needs)), matches)
    return F.coalesce(let(matches, placed), F.array())


def secret_spans(docs: DataFrame) -> DataFrame:
    """Spans of credentials in each document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``text_hash`` and ``spans``, an array of
    ``start``, ``kind`` (position in ``KINDS``) and ``stop`` in code points,
    ordered. A null text has no spans.

    Parts are linked by an interval join on their positions. Whether a partner
    stands in scope is all that matters, so no pairs are listed: the furthest end
    of the parts before, and the next start of those after, decide. Scopes never
    leave a document.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = F.concat(*(_found(text, number, kind) for number, kind in enumerate(KINDS)))
    found = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"),
        parts.alias("parts")).select("row", "doc_id", "text_hash", F.inline_outer("parts"))

    row = Window.partitionBy("row")
    placed = found.repartition("row").withColumn(
        "stop", F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row", "kind").orderBy("turn"))
    ).withColumn("start", F.col("stop") - F.col("size")).withColumn("valid", F.coalesce("valid", F.lit(False)))

    numbers = lambda names: [n for n, kind in enumerate(KINDS) if kind.name in names]
    strong = F.col("kind") < len(STRONG)
    before = row.orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    alone = placed.withColumn("inside", F.max(F.when(
        strong & F.col("valid"), F.col("stop"))).over(before)).withColumn(
        "valid", F.col("valid") & (strong | F.coalesce(F.col("inside") <= F.col("start"), F.lit(True))))
    upwards, downwards = row.orderBy("start", "kind"), row.orderBy(F.desc("start"), F.desc("kind"))

    def near(names: tuple[str, ...]) -> Column:
        partner = F.col("valid") & F.col("kind").isin(numbers(names))
        ended = F.max(F.when(partner, F.col("stop"))).over(upwards.rowsBetween(Window.unboundedPreceding, 0))
        starts = F.min(F.when(partner, F.col("start"))).over(downwards.rowsBetween(Window.unboundedPreceding, 0))
        return F.coalesce(ended >= F.col("start") - SCOPE, F.lit(False)) | F.coalesce(
            starts <= F.col("stop") + SCOPE, F.lit(False))

    linked = alone.withColumn("linked", near(SECRETS) & near(IDENTIFIERS))
    span = F.when(F.col("valid") & (strong | F.col("linked")), F.struct("start", "kind", "stop"))
    return linked.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("text_hash").alias("text_hash"),
        F.array_sort(F.collect_list(span)).alias("spans")).drop("row")


def joined_spans(spans: Column) -> Column:
    """Spans as text, ``kind:start:stop`` joined by commas."""
    names = F.array(*(F.lit(kind.name) for kind in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every credential span of ``text`` replaced by a mask."""
    found = secret_spans(docs).where(F.size("spans") > 0).select(
        row_key(F.col("doc_id")).alias("found_key"), F.col("text_hash").alias("found_hash"), "spans")
    found = WorkTables(docs.sparkSession, "secrets").store(found.distinct(), "spans")
    text = docs["text"]

    def step(done: Column, span: Column) -> Column:
        gap = text.substr(done["stop"].cast("int") + 1, (span["start"] - done["stop"]).cast("int"))
        return F.when(span["stop"] <= done["stop"], done).otherwise(F.struct(
            span["stop"].alias("stop"), F.concat(done["parts"], F.array(gap, F.lit(MASK))).alias("parts")))

    begin = F.struct(F.lit(0).cast("long").alias("stop"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate(found["spans"], begin, step, lambda done: F.concat(
        F.array_join(done["parts"], ""), text.substr(done["stop"].cast("int") + 1, F.length(text))))
    same = (row_key(docs["doc_id"]) == found["found_key"]) & (F.xxhash64(text) == found["found_hash"])
    columns = [
        F.coalesce(masked, text).alias(name) if name == "text" else docs[name] for name in docs.columns]
    return docs.join(found, same, "left").select(columns)
