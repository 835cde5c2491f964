"""Web archives: give records that only say "not modified" the content they refer to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from msgstream.llm.common import written

#: Header fields of a 304 response that do not replace those of the stored response: fields of one
#: connection, and fields that describe the stored body (RFC 9111, sections 3.1 and 3.2).
NOT_MERGED = (
    "connection keep-alive proxy-authenticate proxy-authentication-info proxy-authorization proxy-connection "
    "te trailer transfer-encoding upgrade content-encoding content-length content-range content-type"
).split()


def canonical_url(url: Column) -> Column:
    """One form for the addresses of one resource.

    Scheme, ``www.``, user, default port and fragment are dropped, the host is
    lower-cased, an empty path becomes ``/``, and query parameters are sorted.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_extract(bare, r"^(?:[^/?@]*@)?([^/?]*)", 1)
    host = F.regexp_replace(F.regexp_replace(F.lower(host), r":(80|443)?$", ""), r"^www\d*\.", "")
    path = F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1)
    query = F.regexp_extract(bare, r"\?(.*)$", 1)
    ordered = F.when(query != "", F.concat(F.lit("?"), F.array_join(F.array_sort(F.split(query, "&")), "&"))).otherwise("")
    return F.concat(host, F.when(path == "", "/").otherwise(path), ordered)


def header(headers: Column, name: str) -> Column:
    """The first value of a header field, whatever the case of its name; null if there is none."""
    return F.trim(F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"])


def merged_headers(stored: Column, fresh: Column) -> Column:
    """The stored response's header fields, updated by those of the 304 response that may replace them."""
    named = F.filter(F.split(F.lower(F.coalesce(header(fresh, "connection"), F.lit(""))), r"\s*,\s*"), lambda n: n != "")
    barred = F.concat(F.array(*map(F.lit, NOT_MERGED)), named)
    updates = F.filter(fresh, lambda h: ~F.array_contains(barred, F.lower(h["name"])))
    names = F.transform(updates, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.array_contains(names, F.lower(h["name"]))), updates)


def _latest_earlier(records: DataFrame) -> DataFrame:
    """``(record_id, source_id)``: for each revisit the latest full response for its URL that is not later.

    The records of a URL are cut into days. Within a day a running window finds
    the response; the last response of each earlier day comes from a summary
    with one row per URL and day. A URL that is captured all the time is thus
    spread over as many tasks as there are days.
    """
    full = F.when(F.col("full"), F.struct("captured_at", "record_id"))
    day = Window.partitionBy("address", "day")
    running = day.orderBy("captured_at", F.desc("full"), "record_id").rowsBetween(Window.unboundedPreceding, 0)
    same_day = records.select("*", F.last(full, True).over(running).alias("found")).filter("not full")
    days = records.groupBy("address", "day").agg(F.max(full).alias("latest"))
    earlier = Window.partitionBy("address").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("address", "day", F.last("latest", True).over(earlier).alias("carried"))
    return same_day.join(carried, ["address", "day"]).select("record_id", F.coalesce("found", "carried")["record_id"].alias("source_id"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Resolve "not modified" revisits to the response that the server confirmed.

    ``captures`` has one row per archived response: ``record_id`` (unique),
    ``url``, ``captured_at``, ``status``, ``headers`` (an array of name and
    value, in order) and ``body``; other columns are ignored. Rows with status
    200 are full responses, rows with status 304 are revisits, others are left
    out. One row comes back per revisit: ``record_id``, ``url``,
    ``captured_at``, ``source_id``, ``outcome``, ``headers`` and ``body``.

    The source is the latest full response for the same canonical URL that is
    not later; at equal times a full response counts as earlier, and the larger
    ``record_id`` as later. Then the validators are compared: ``ETag``, where
    the revisit has one, without regard to its weak mark, otherwise
    ``Last-Modified``. ``outcome`` is

    - ``resolved``: they agree; headers are merged and the body is the source's,
    - ``unvalidated``: the revisit has no validator; treated like ``resolved``,
    - ``changed``: they differ, so the confirmed response is not in the archive,
    - ``missing``: there is no earlier full response, or no URL or time.

    In the last two cases the headers are the revisit's own and the body is null.
    """
    narrow = written(
        captures.filter("status in (200, 304)").select(
            "record_id",
            "captured_at",
            canonical_url(F.col("url")).alias("address"),
            F.to_date("captured_at").alias("day"),
            (F.col("status") == 200).alias("full"),
        ),
        "captures",
    )
    sources = _latest_earlier(narrow.filter("address is not null and captured_at is not null"))
    stored = captures.filter("status = 200").select(F.col("record_id").alias("source_id"), F.col("headers").alias("stored_headers"), "body")
    revisits = captures.filter("status = 304").select("record_id", "url", "captured_at", F.coalesce("headers", F.array().cast(captures.schema["headers"].dataType)).alias("headers"))
    paired = revisits.join(sources, "record_id", "left").join(stored, "source_id", "left")

    def tag(column: str) -> Column:
        return F.regexp_replace(header(F.col(column), "etag"), "^W/", "")

    theirs = F.when(tag("headers").isNotNull(), tag("headers").eqNullSafe(tag("stored_headers"))).when(
        header(F.col("headers"), "last-modified").isNotNull(),
        header(F.col("headers"), "last-modified").eqNullSafe(header(F.col("stored_headers"), "last-modified")),
    )
    outcome = F.when(F.col("source_id").isNull(), "missing").when(theirs, "resolved").when(theirs.isNull(), "unvalidated").otherwise("changed")
    found = F.col("outcome").isin("resolved", "unvalidated")
    stored_fields = F.coalesce("stored_headers", F.array().cast(captures.schema["headers"].dataType))
    return paired.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "captured_at",
        "source_id",
        "outcome",
        F.when(found, merged_headers(stored_fields, F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
        F.when(found, F.col("body")).alias("body"),
    )
