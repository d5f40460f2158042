"""Bodies and headers for revisits that a server answered with "not modified".

Each revisit is joined as of its time to the latest earlier full response of the same canonical
URL. Captures are grouped by URL and stretch of time, so that a URL fetched all day long is
spread over many tasks; what was latest before a stretch comes from one small row for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Fields that describe the stored body or one connection; a revisit does not replace them.
KEPT_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authorization",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

#: Query parameters that only track where a visitor came from.
TRACKING = r"^(utm_[a-z]+|gclid|fbclid|msclkid|mc_cid|mc_eid)(=|$)"


def canonical_url(url: Column) -> Column:
    """A URL without scheme, user, ``www.``, default port, fragment, tracking parameters and last
    slash, with its host in lower case and its parameters sorted. Null if it has no host."""
    parts = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(?:[Ww]{3}\.)?([^/?#]+)([^?#]*)\??([^#]*)"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), ":(80|443)?$", "")
    path = F.regexp_replace(F.regexp_extract(url, parts, 2), r"/+\s*$", "")
    query = F.filter(
        F.split(F.regexp_extract(url, parts, 3), "&"),
        lambda p: (F.length(F.trim(p)) > 0) & ~F.lower(p).rlike(TRACKING),
    )
    parameters = F.array_join(F.array_sort(query), "&")
    return F.when(
        F.length(host) > 0,
        F.concat(host, path, F.when(F.length(parameters) > 0, F.concat(F.lit("?"), parameters)).otherwise("")),
    )


def plain_headers(headers: Column) -> Column:
    """Headers with their names in lower case; of a name given twice the last value stays."""
    fields = F.transform(
        F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>")),
        lambda f: F.struct(F.lower(F.trim(f["key"])).alias("key"), f["value"].alias("value")),
    )
    last = F.filter(
        fields, lambda f, i: ~F.exists(F.slice(fields, i + 2, F.size(fields)), lambda g: g["key"] == f["key"])
    )
    return F.map_from_entries(last)


def merged_headers(stored: Column, revisit: Column) -> Column:
    """The stored headers, brought up to date by those of the revisit that may replace them."""
    news = F.map_filter(revisit, lambda name, _: ~name.isin(*KEPT_HEADERS))
    return F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(news, name)), news)


def _same(validator: str) -> Column:
    return F.col(f"response.{validator}") == F.col(validator)


def _capture_key() -> Column:
    """The record id as text; for a capture without one, a digest of its URL, time and headers."""
    content = F.struct("url", F.unix_micros("fetched_at").alias("at"), "headers")
    digest = F.sha2(F.to_json(content, {"ignoreNullFields": "false"}), 256)
    return F.coalesce(F.col("record_id").cast("string"), digest)


def match_revisits(captures: DataFrame, stretch_hours: int = 24) -> DataFrame:
    """One row per revisit: ``capture_key``, ``record_id``, ``response_id`` and ``outcome``.

    ``capture_key`` tells revisits apart, also those without a record id.

    The response is the latest full one (status 200) fetched strictly before the revisit (status
    304) from the same canonical URL; of those fetched at one moment the one with the largest
    record id. ``outcome`` is ``resolved``; ``changed`` if both carry an entity tag (or else a
    modification date) and they differ, so that the revisit speaks of another body; or ``no
    response``.
    """
    headers = plain_headers(F.col("headers"))
    events = captures.where(F.col("status").isin(200, 304)).select(
        _capture_key().alias("capture_key"),
        "record_id",
        (F.col("status") == 304).alias("revisit"),
        F.coalesce(canonical_url(F.col("url")), F.concat(F.lit("#"), _capture_key())).alias("page"),
        F.unix_micros("fetched_at").alias("at"),
        F.regexp_replace(headers["etag"], "^W/", "").alias("etag"),
        headers["last-modified"].alias("modified"),
    )
    events = events.withColumn("stretch", F.floor(F.col("at") / (stretch_hours * 3_600_000_000)))
    full = F.when(
        ~F.col("revisit") & F.col("at").isNotNull(), F.struct("at", "record_id", "etag", "modified")
    )
    in_stretch = Window.partitionBy("page", "stretch")
    earlier = in_stretch.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    seen = events.withColumn("response", F.max(full).over(earlier)).where("revisit and at is not null")
    before = Window.partitionBy("page").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        events.groupBy("page", "stretch")
        .agg(F.max(full).alias("latest"))
        .select("page", "stretch", F.max("latest").over(before).alias("carried"))
        .where(F.col("carried").isNotNull())
    )
    matched = seen.join(carried, ["page", "stretch"], "left").withColumn(
        "response", F.coalesce("response", "carried")
    )
    agree = F.coalesce(_same("etag"), _same("modified"), F.lit(True))
    undated = events.where("revisit and at is null").select(
        "capture_key", "record_id", F.lit(None).cast(events.schema["record_id"].dataType).alias("response_id"), F.lit("no response").alias("outcome")
    )
    return matched.select(
        "capture_key",
        "record_id",
        F.when(agree, F.col("response.record_id")).alias("response_id"),
        F.when(F.col("response").isNull(), "no response").when(agree, "resolved").otherwise("changed").alias("outcome"),
    ).unionByName(undated)


def resolve_revisits(captures: DataFrame, stretch_hours: int = 24) -> DataFrame:
    """One row per revisit with what it stands for: ``record_id``, ``url``, ``fetched_at``,
    ``response_id``, ``outcome``, ``headers`` and ``body``.

    ``captures`` has ``record_id``, ``url``, ``fetched_at`` (timestamp), ``status``, ``headers``
    (map) and ``body``; other columns are ignored. Headers are the response's, brought up to date
    by the revisit's, names in lower case. Without a response (see ``match_revisits``; also for a
    null URL or time) headers are the revisit's own and the body is null. Repeated captures count
    once; revisits without a record id are rows of their own unless URL, time and headers are all
    the same. An empty table gives no rows.
    """
    captures = captures.select("record_id", "url", "fetched_at", "status", "headers", "body")
    revisits = (
        captures.where("status = 304")
        .withColumn("capture_key", _capture_key())
        .drop("status", "body")
        .dropDuplicates(["capture_key"])
    )
    matches = match_revisits(captures, stretch_hours).drop("record_id").dropDuplicates(["capture_key"])
    responses = (
        captures.where("status = 200")
        .select(F.col("record_id").alias("response_id"), plain_headers(F.col("headers")).alias("stored"), "body")
        .dropDuplicates(["response_id"])
    )
    own = plain_headers(F.col("headers"))
    return (
        revisits.join(matches, "capture_key")
        .join(responses, "response_id", "left")
        .select(
            "record_id",
            "url",
            "fetched_at",
            "response_id",
            "outcome",
            F.when(F.col("stored").isNull(), own).otherwise(merged_headers(F.col("stored"), own)).alias("headers"),
            "body",
        )
    )
