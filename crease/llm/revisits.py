"""Resolution of web-archive revisit records that carry no body of their own.

A crawler that gets "304 Not Modified" stores a revisit record.  Its content
is that of the latest earlier full response for the same canonical URL, if
the validators agree, with the header fields that a 304 may update.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Fields of a stored response that a 304 must not replace (RFC 9111, section 3.2, and hop-by-hop fields).
KEPT_FIELDS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type",
    "keep-alive", "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """Scheme-free URL with a lower-case host; no fragment, default port, tracking fields or final slash."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^(?i)https?://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), ":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, "^[^/?]*([^?]*)", 1), "/+$", "")
    fields = F.filter(F.split(F.regexp_extract(bare, "\\?(.*)$", 1), "&"), lambda x: (x != "") & ~x.rlike("^(utm_[a-z]+|ref)="))
    query = F.array_join(F.sort_array(fields), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _lower_names(headers: Column) -> Column:
    """Headers with lower-case names; of fields that differ only in case, the first."""
    entries = F.transform(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))),
                          lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.map_from_entries(F.filter(entries, lambda e, i: F.array_position(F.transform(entries, lambda x: x["key"]), e["key"]) == i + 1))


def _same_etag(a: Column, b: Column) -> Column:
    """Weak comparison, as revalidation uses it: the mark of a weak tag does not count.  Null if a side has none."""
    opaque = [F.regexp_replace(F.trim(side["etag"]), "^W/", "") for side in (a, b)]
    return opaque[0] == opaque[1]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit record with the response that it stands for.

    ``records``: record_id, kind ('response' or 'revisit'), url, captured_at,
    status, headers (map), payload_digest.  A full response has status 200.

    Result: record_id, url_key, captured_at, outcome, response_id,
    payload_digest and headers.  ``outcome`` is 'resolved', 'changed' (the
    strongest validator that both records have differs: ETag, then payload
    digest, then Last-Modified), 'unverified' (no common validator) or
    'missing' (no earlier response, or a null URL or time).  Only resolved
    rows have a response and headers.  A response captured at the same time
    as the revisit counts as earlier; among several the largest record_id does.

    The latest response is found within each hour of a URL, and carried over
    from earlier hours by one summary row per hour, so a URL with very many
    captures is spread over many tasks.
    """
    rows = records.select(
        "record_id", "kind", "captured_at", canonical_url(F.col("url")).alias("url_key"),
        F.date_trunc("hour", "captured_at").alias("hour"),
        _lower_names(F.col("headers")).alias("headers"), "payload_digest",
        ((F.col("kind") == "response") & (F.col("status") == 200)).alias("full"),
    ).filter("kind = 'revisit' or full")
    response = F.when(F.col("full"), F.struct("record_id", "payload_digest", "headers"))
    rows = rows.withColumn("response", response)
    timed = F.col("url_key").isNotNull() & F.col("captured_at").isNotNull()
    hours = (
        rows.filter(timed).groupBy("url_key", "hour")
        .agg(F.max_by("response", F.when(F.col("full"), F.struct("captured_at", "record_id"))).alias("latest"))
    )
    before = W.partitionBy("url_key").orderBy("hour").rowsBetween(W.unboundedPreceding, -1)
    carried = hours.select("url_key", "hour", F.last("latest", ignorenulls=True).over(before).alias("carried"))
    so_far = W.partitionBy("url_key", "hour").orderBy("captured_at", F.desc("full"), "record_id").rowsBetween(W.unboundedPreceding, 0)
    within = rows.filter(timed).withColumn("found", F.last("response", ignorenulls=True).over(so_far)).filter("kind = 'revisit'")
    joined = within.join(carried, ["url_key", "hour"], "left").withColumn("found", F.coalesce("found", "carried"))
    untimed = rows.filter(~timed & (F.col("kind") == "revisit")).withColumn("found", F.lit(None).cast(joined.schema["found"].dataType))
    shared = ["record_id", "url_key", "captured_at", "headers", "payload_digest", "found"]
    found = joined.select(*shared).unionByName(untimed.select(*shared))
    theirs = F.col("found.headers")
    same = F.coalesce(
        _same_etag(F.col("headers"), theirs),
        F.col("payload_digest") == F.col("found.payload_digest"),
        F.col("headers")["last-modified"] == theirs["last-modified"],
    )
    outcome = (
        F.when(F.col("found").isNull(), "missing").when(same.isNull(), "unverified").when(same, "resolved").otherwise("changed")
    )
    fresh = F.map_filter("headers", lambda k, v: ~k.isin(*KEPT_FIELDS))
    merged = F.map_concat(F.map_filter(theirs, lambda k, v: ~F.array_contains(F.map_keys(fresh), k)), fresh)
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "url_key", "captured_at", "outcome",
        F.when(resolved, F.col("found.record_id")).alias("response_id"),
        F.when(resolved, F.col("found.payload_digest")).alias("payload_digest"),
        F.when(resolved, merged).alias("headers"),
    )
