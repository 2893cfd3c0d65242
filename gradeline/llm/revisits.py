"""Web archive revisit records resolved to the response they confirm.

A server that answers "not modified" sends headers but no body. Its record is
completed from the latest earlier full response of the same canonical URL, if
the validators of both agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a "not modified" answer may update in the stored response.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")
#: Query parameters that track visitors and do not select content.
TRACKING = r"^(utm_[a-z]+|gclid|fbclid|ref)(=|$)"


def canonical_url(url: Column) -> Column:
    """``url`` without scheme, fragment, default port and tracking parameters,
    with its host in lower case and its parameters in order."""
    bare = F.regexp_replace(F.regexp_replace(url, r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1)
    query = F.array_sort(F.filter(
        F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"),
        lambda part: (part != "") & ~part.rlike(TRACKING)))
    return F.concat(host, F.when(path == "", "/").otherwise(path),
                    F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def _lower_names(headers: Column) -> Column:
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]), e["value"]))
    names = F.array_distinct(F.transform(entries, lambda e: e["col1"]))
    value = lambda name: F.get(F.filter(entries, lambda e: e["col1"] == name), F.lit(0))["value"]
    return F.coalesce(F.map_from_entries(F.transform(names, lambda n: F.struct(n, value(n)))),
                      F.create_map().cast("map<string,string>"))


def resolve_revisits(records: DataFrame, bucket: str = "day") -> DataFrame:
    """The response behind each revisit record.

    ``records`` needs ``record_id``, ``url``, ``captured_at`` (timestamp),
    ``kind`` (``response`` or ``revisit``) and ``headers`` (map of strings);
    other columns are ignored. Returns one row per revisit: ``record_id``,
    ``canonical``, ``captured_at``, ``response_id``, ``status`` and
    ``headers``. The status is ``resolved``, ``no earlier response``,
    ``changed`` (the validators differ) or ``no validator``; only resolved
    rows have a ``response_id`` and the response's headers, updated by those
    that such an answer may change. Entity tags are compared first, dates of
    last change otherwise. A response at the very time of the revisit is not
    earlier; of several at one time, the largest ``record_id`` counts. Records
    without URL or time resolve to nothing.

    This is an as-of join. A URL with very many captures is split by time: the
    last response of each ``bucket`` is carried over to later ones, so only
    the captures of one bucket are sorted together. Records without URL or time
    are set aside first.
    """
    headers = _lower_names(F.col("headers"))
    response = F.when(F.col("kind") == "response", F.struct(
        F.col("captured_at").alias("at"), F.col("record_id").alias("id"), F.col("headers").alias("headers")))
    captures = (
        records.where("kind in ('response', 'revisit')")
        .select("record_id", canonical_url(F.col("url")).alias("canonical"), "captured_at", "kind",
                headers.alias("headers"))
        .withColumn("response", response)
        .withColumn("bucket", F.date_trunc(bucket, "captured_at")))

    complete = F.col("canonical").isNotNull() & F.col("captured_at").isNotNull()
    aside = captures.where(~complete).withColumn("found", F.lit(None).cast(captures.schema["response"].dataType))
    captures = captures.where(complete)

    keys = ["canonical", "bucket"]
    past = Window.partitionBy("canonical").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max_by("response", F.struct("response.at", "response.id"))
    carried = captures.groupBy(keys).agg(last.alias("latest")).select(
        *keys, F.last("latest", ignorenulls=True).over(past).alias("carried"))
    within = Window.partitionBy(keys).orderBy(
        "captured_at", F.col("kind") == "response", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    found = (
        captures.withColumn("own", F.last("response", ignorenulls=True).over(within))
        .join(carried, keys, "left").withColumn("found", F.coalesce("own", "carried"))
        .unionByName(aside, allowMissingColumns=True).where("kind = 'revisit'"))

    tag = lambda h: F.regexp_replace(h["etag"], r"^W/", "")
    old, new = F.col("found.headers"), F.col("headers")
    agree = F.coalesce(tag(old) == tag(new), old["last-modified"] == new["last-modified"])
    status = (F.when(F.col("found").isNull(), "no earlier response").when(agree.isNull(), "no validator")
              .when(agree, "resolved").otherwise("changed"))
    updates = F.map_filter(new, lambda name, _: name.isin(*UPDATED_HEADERS))
    kept = F.map_filter(old, lambda name, _: ~F.map_contains_key(updates, name))
    resolved = F.col("status") == "resolved"
    return found.withColumn("status", status).select(
        "record_id", "canonical", "captured_at",
        F.when(resolved, F.col("found.id")).alias("response_id"), "status",
        F.when(resolved, F.map_concat(kept, updates)).alias("headers"))
