"""Resolves "not modified" revisits of a web archive to the responses they stand for.

Each revisit takes the latest earlier full response of its canonical URL, if their
validators agree, with the headers that a "not modified" answer may update.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Header fields that a 304 response carries to update a stored one.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """The URL without what doesn't change the page.

    Scheme, user, ``www.``, default port, fragment, ``utm_`` parameters and a closing slash go;
    the host is in lower case and parameters are in order.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(bare, r"^(?:[^/?@]*@)?(?i:www\.)?([^/?]*)", 1))
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    asked = F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.startswith("utm_"))
    query = F.when(F.size(asked) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(asked), "&"))).otherwise("")
    return F.concat(F.regexp_replace(host, r":(80|443)$", ""), path, query)


def header(headers: Column, name: str) -> Column:
    """The first value of a header field, or null."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every revisit of ``records`` with the response it stands for.

    ``records`` has record_id, url, fetched (timestamp), kind ("response" or "revisit"),
    headers (array of name and value) and payload_digest.  Responses at the same instant
    are not earlier; of several latest ones, the largest record_id counts.  ETags compare
    without their weak mark; dates of last change only where an ETag is missing.

    A revisit without URL or time has no response.

    A URL may have any number of records: they are searched day by day, and each day
    gets the last response of the days before from a summary with one row a day.

    Returns record_id, url_key, fetched, outcome ("resolved", "changed" if validators
    differ, "unverified" without a common validator, "no response"), response_id,
    response_fetched, payload_digest and headers; the last two are null unless resolved.
    """
    kept = records.where(F.col("kind").isin("response", "revisit")).select(
        "record_id", "fetched", "kind", "headers", "payload_digest",
        F.nullif(canonical_url(F.col("url")), F.lit("")).alias("url_key"),
        F.to_date("fetched").alias("day"), F.unix_micros(F.col("fetched").cast("timestamp")).alias("at"),
    )
    rank = F.when((F.col("kind") == "response") & F.col("at").isNotNull(), F.struct("at", "record_id"))
    full = F.struct("record_id", "fetched", "headers", "payload_digest")
    days = kept.where("kind = 'response' AND at IS NOT NULL").groupBy("url_key", "day").agg(
        F.max_by(full, rank).alias("latest"), F.max(rank).alias("rank")
    )
    visited = kept.where("kind = 'revisit'").select("url_key", "day").distinct()
    before = Window.partitionBy("url_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = visited.join(days, ["url_key", "day"], "full").select(
        "url_key", "day", F.last("latest", ignorenulls=True).over(before).alias("carried")
    )
    same_day = Window.partitionBy("url_key", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = kept.withColumn("own", F.max_by(full, rank).over(same_day)).where("kind = 'revisit'")
    placed = F.col("at").isNotNull() & F.col("url_key").isNotNull()
    found = found.join(days, ["url_key", "day"], "left").withColumn("r", F.when(placed, F.coalesce("own", "carried")))

    def tag(headers: str) -> Column:
        return F.regexp_replace(header(F.col(headers), "etag"), "^W/", "")

    def changed(headers: str) -> Column:
        return header(F.col(headers), "last-modified")

    agree = F.coalesce(tag("headers") == tag("r.headers"), changed("headers") == changed("r.headers"))
    outcome = (
        F.when(F.col("r").isNull(), "no response").when(agree.isNull(), "unverified").when(agree, "resolved").otherwise("changed")
    )
    updates = F.filter("headers", lambda h: F.lower(h["name"]).isin(*UPDATED_HEADERS))
    names = F.transform(updates, lambda h: F.lower(h["name"]))
    merged = F.concat(F.filter("r.headers", lambda h: ~F.array_contains(names, F.lower(h["name"]))), updates)
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "url_key", "fetched", "outcome",
        F.col("r.record_id").alias("response_id"), F.col("r.fetched").alias("response_fetched"),
        F.when(resolved, F.col("r.payload_digest")).alias("payload_digest"), F.when(resolved, merged).alias("headers"),
    )
