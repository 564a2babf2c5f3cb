"""Resolving "not modified" revisits of a web crawl to the response they stand for.

A revisit record has headers but no body.  It is joined as of its fetch time to
the latest earlier full response of the same canonical URL; if their validators
agree, the stored response is served with the headers that a 304 may update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.session import checkpoint_dir

# Headers that a "304 Not Modified" response carries for the stored one (HTTP semantics, section 15.4.5).
UPDATED = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def canonical_url(url: Column) -> Column:
    """A URL without scheme, default port, ``www.``, fragment, campaign parameters and final slashes; host in lower case."""
    rest = F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://", "")
    rest = F.regexp_replace(rest, "#.*$", "")
    host = F.lower(F.regexp_extract(rest, "^[^/?]*", 0))
    host = F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"),
                     lambda p: (p != "") & ~p.rlike(r"(?i)^(utm_[a-z]+|gclid|fbclid)(=|$)"))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&"))).otherwise(""))


def as_of(points: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Replace ``value`` by the last one not null at a strictly earlier time of the same key.

    ``points`` holds each (key, time) once and should be stored.  A key with many points is cut
    into stretches of time at its own quantiles: each stretch is looked through by itself, and
    its last value is handed on, so no task holds a whole key.
    """
    whole = max(1, int(points.count() ** 0.5))
    cuts = (points.groupBy(key).agg(F.count("*").alias("_n"), F.percentile_approx(time, [i / 256 for i in range(1, 256)], 2000).alias("_cuts"))
            .filter(F.col("_n") > whole).select(key, F.array_distinct("_cuts").alias("_cuts")))
    cut = points.join(cuts, key, "left").withColumn(
        "_part", F.coalesce(F.size(F.filter("_cuts", lambda c: c < F.col(time))), F.lit(0))).drop("_cuts")
    inside = Window.partitionBy(key, "_part").orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = cut.groupBy(key, "_part").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(time))).alias("_last")).select(
        key, "_part", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    return cut.withColumn(value, F.last(value, ignorenulls=True).over(inside)).join(carried, [key, "_part"]).withColumn(
        value, F.coalesce(value, "_carried")).drop("_part", "_carried")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Each revisit with the response it stands for.

    ``records`` has ``record_id`` (unique), ``url``, ``fetched_at`` (timestamp), ``status`` (200: full
    response, 304: revisit; others are ignored), ``headers`` (map, names in any case) and ``body``.
    The result has ``record_id``, ``url``, ``fetched_at``, ``response_id``, ``outcome``, ``headers`` and
    ``body``.  Outcomes: ``resolved``; ``no_response`` without an earlier full response, URL or time;
    ``changed`` if an entity tag or, for want of one, a modification date differs from the
    response's.  Only resolved rows have a body.  Of responses fetched at the same moment the one
    with the largest ``record_id`` counts, and of headers whose names differ only in case the last one.
    A revisit without validators is taken at its word.
    """
    checkpoint_dir(records.sparkSession)
    entries = F.map_entries("headers")
    names = F.array_distinct(F.transform(F.map_keys("headers"), F.lower))
    lower = F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: F.lower(e["key"]) == n), -1)["value"]))
    rows = records.withColumn("_url", canonical_url(F.col("url")))
    timed = rows.filter("_url is not null and fetched_at is not null and status in (200, 304)")
    points = timed.groupBy("_url", F.unix_micros("fetched_at").alias("_at")).agg(
        F.max(F.when(F.col("status") == 200, F.col("record_id"))).alias("response_id")).checkpoint()
    found = as_of(points, "_url", "_at", "response_id").filter("response_id is not null")

    revisits = rows.filter("status = 304").select("record_id", "url", "fetched_at", "_url", F.unix_micros("fetched_at").alias("_at"),
                                                  F.coalesce(lower, F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<string>"))).alias("_new"))
    responses = records.filter("status = 200").select(F.col("record_id").alias("response_id"), "body",
                                                      F.coalesce(lower, F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<string>"))).alias("_old"))
    joined = revisits.join(found, ["_url", "_at"], "left").join(responses, "response_id", "left")

    def tag(headers: str) -> Column:
        return F.regexp_replace(F.col(headers)["etag"], "^W/", "")

    same = F.coalesce(tag("_new") == tag("_old"), F.col("_new")["last-modified"] == F.col("_old")["last-modified"], F.lit(True))
    outcome = F.when(F.col("response_id").isNull(), "no_response").when(same, "resolved").otherwise("changed")
    fresh = F.map_filter("_new", lambda k, _: k.isin(*UPDATED))
    merged = F.map_concat(F.map_filter("_old", lambda k, _: ~F.array_contains(F.map_keys(fresh), k)), fresh)
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "fetched_at", "response_id", "outcome",
        F.when(F.col("outcome") == "resolved", merged).otherwise(F.col("_new")).alias("headers"),
        F.when(F.col("outcome") == "resolved", F.col("body")).alias("body"))
