"""Response reuse: which saved responses may answer planned requests, and how often they do.

Requests and saved responses meet on a request key (endpoint, method and a
normalised URL). "Fresh at planned_at" is a time-range condition, so the join is
bucketed by time: each reusable response is listed in the hour buckets its
lifetime covers, each request in the bucket of its planned time, and the join
runs on (key, bucket). Only responses alive in a request's own hour are
compared, never every pair that shares a URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.functions import json as J
from pagewise.functions import urls as U
from pagewise.operators import records as R
from pagewise.sources import tables

DEFAULT_LIFETIME_S = 3600
MAX_REUSABLE_CHARS = 1_048_576
BUCKET_S = 3600


def header_values(headers: Column, name: str) -> Column:
    """All values of a multi-valued header (any name case), joined by ', '; NULL if absent."""
    vals = F.flatten(F.transform(F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == name.lower()),
                                 lambda e: F.coalesce(e["value"], F.array().cast("array<string>"))))
    return F.when(F.size(vals) > 0, F.array_join(vals, ", "))


def header_value(headers: Column, name: str) -> Column:
    """First value of a header in a map<string, string> (any name case)."""
    return F.get(F.map_values(F.map_filter(headers, lambda k, v: F.lower(k) == name.lower())), 0)


def first_header_value(headers: Column, name: str) -> Column:
    """First value of a header in a map<string, array<string>> (any name case)."""
    return F.get(F.flatten(F.map_values(F.map_filter(headers, lambda k, v: F.lower(k) == name.lower()))), 0)


def expiry(pages: DataFrame) -> DataFrame:
    """Per distinct page_id: reusable, lifetime_s and expires_at."""
    df = R.distinct_pages(pages)
    cc = F.lower(F.coalesce(header_values(F.col("response_headers"), "Cache-Control"), F.lit("")))
    pragma = F.lower(F.coalesce(header_values(F.col("response_headers"), "Pragma"), F.lit("")))
    max_age = F.regexp_extract(cc, r"max-age\s*=\s*([0-9]+)", 1)
    lifetime = F.when(max_age != "", max_age.try_cast("bigint")).otherwise(F.lit(DEFAULT_LIFETIME_S)).cast("bigint")
    reusable = ~(F.col("status").isNull() | (F.col("status") >= 400)
                 | cc.contains("no-cache") | cc.contains("no-store") | cc.contains("private")
                 | pragma.contains("no-cache")
                 | F.coalesce(F.char_length("body") > MAX_REUSABLE_CHARS, F.lit(False)))
    return df.withColumn("reusable", reusable).withColumn("lifetime_s", lifetime).withColumn(
        "expires_at", F.when(F.col("reusable"), F.timestamp_add("SECOND", F.col("lifetime_s"), F.col("fetched_at"))))


def response_expiry(spark: SparkSession, folder: str) -> DataFrame:
    return expiry(tables.pages(spark, folder)).select("page_id", "reusable", "lifetime_s", "expires_at")


def request_key(api_id: Column, method: Column, url: Column) -> Column:
    return F.concat_ws(" ", api_id, F.upper(method), U.request_key_url(url))


def kept_requests(planned: DataFrame) -> DataFrame:
    """Planned requests once per (key, planned_at), keeping the smallest request_id."""
    req = planned.withColumn("rkey", request_key(F.col("api_id"), F.col("method"), F.col("url")))
    first = (req.groupBy("rkey", "planned_at").agg(F.min("request_id").alias("request_id")))
    return req.join(first, ["rkey", "planned_at", "request_id"], "left_semi")


# Bucket widths for the freshness join, by response lifetime: each response is listed in at most
# about 60 buckets of its class, and each request looks up its bucket in every class.
LIFETIME_CLASSES = ((86_400, 3_600), (60 * 86_400, 86_400), (None, 30 * 86_400))


def _bucket(ts: Column, width_s: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_s * 1_000_000)).cast("bigint")


def fresh_matches(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Per kept request: skip flag and the fresh saved response with the latest fetched_at."""
    saved = (expiry(pages).where(F.col("reusable"))
             .select("page_id", "fetched_at", "expires_at", "lifetime_s",
                     request_key(F.col("api_id"), F.col("method"), F.col("request_url")).alias("rkey")))
    reqs = requests.select("request_id", "rkey", "planned_at")
    pairs = None
    low = -1
    for high, width in LIFETIME_CLASSES:
        in_class = F.col("lifetime_s") > low
        if high is not None:
            in_class = in_class & (F.col("lifetime_s") <= high)
        cls = saved.where(in_class)
        spans = cls.withColumn("bucket", F.explode(F.sequence(_bucket(F.col("fetched_at"), width),
                                                              _bucket(F.col("expires_at"), width))))
        part = reqs.withColumn("bucket", _bucket(F.col("planned_at"), width)).join(spans, ["rkey", "bucket"])
        pairs = part if pairs is None else pairs.unionByName(part)
        low = high or low
    pairs = pairs.where((F.col("fetched_at") <= F.col("planned_at")) & (F.col("planned_at") < F.col("expires_at")))
    best = pairs.groupBy("request_id").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    return (requests.select("request_id").join(best, "request_id", "left")
            .withColumn("skip", F.col("page_id").isNotNull()))


def skip_fresh(spark: SparkSession, folder: str) -> DataFrame:
    kept = kept_requests(tables.planned(spark, folder))
    return fresh_matches(kept, tables.pages(spark, folder)).select("request_id", "skip", "page_id")


def validator_pages(pages: DataFrame) -> DataFrame:
    """Distinct 2xx pages with their request key and validators (ETag, Last-Modified)."""
    good = R.distinct_pages(pages).where(R.http_ok(F.col("status")))
    return good.select("page_id", "api_id", "fetched_at",
                       request_key(F.col("api_id"), F.col("method"), F.col("request_url")).alias("rkey"),
                       first_header_value(F.col("response_headers"), "ETag").alias("etag"),
                       first_header_value(F.col("response_headers"), "Last-Modified").alias("last_modified"))


def _http_time(text: Column) -> Column:
    """ISO-8601 or RFC 1123 date text as a timestamp."""
    rfc = F.regexp_replace(F.trim(text), r"^[A-Za-z]{3},\s*", "")
    return F.coalesce(J.iso_timestamp(text),
                      F.when(rfc.rlike(r"^\d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2} GMT$"),
                             F.try_to_timestamp(rfc, F.lit("d MMM yyyy HH:mm:ss 'GMT'"))))


def conditional_hits(planned: DataFrame, pages: DataFrame) -> DataFrame:
    """(request, page) pairs a saved response satisfies: the ETag matches, or not modified since."""
    hdr = F.col("headers")
    req = planned.select("request_id", request_key(F.col("api_id"), F.col("method"), F.col("url")).alias("rkey"),
                         header_value(hdr, "If-None-Match").alias("inm"),
                         header_value(hdr, "If-Modified-Since").alias("ims"))
    req = req.where(F.col("inm").isNotNull() | F.col("ims").isNotNull())
    val = validator_pages(pages).where(F.col("etag").isNotNull() | F.col("last_modified").isNotNull())
    by_etag = req.join(val, (req["rkey"] == val["rkey"]) & (req["inm"] == val["etag"])).select(
        "request_id", "page_id", F.lit("etag").alias("reason"))
    lm, ims = _http_time(F.col("last_modified")), _http_time(F.col("ims"))
    by_time = (req.where(F.col("ims").isNotNull()).join(val.where(F.col("last_modified").isNotNull()), "rkey")
               .where(F.coalesce(lm <= ims, F.lit(False)))
               .where(~F.coalesce(F.col("inm") == F.col("etag"), F.lit(False)))
               .select("request_id", "page_id", F.lit("not_modified").alias("reason")))
    return by_etag.unionByName(by_time)


def unchanged_responses(spark: SparkSession, folder: str) -> DataFrame:
    return conditional_hits(tables.planned(spark, folder), tables.pages(spark, folder))


def refresh_plan(spark: SparkSession, folder: str) -> DataFrame:
    """reuse / conditional / send per kept request, with the validators to add.

    The latest good page with validators at or before planned_at is an as-of
    lookup: request and page rows are unioned per key and ordered by time, and
    ``last(ignorenulls)`` carries the latest page forward.
    """
    pages = tables.pages(spark, folder)
    kept = kept_requests(tables.planned(spark, folder))
    fresh = fresh_matches(kept, pages)
    val = (validator_pages(pages).where(F.col("etag").isNotNull() | F.col("last_modified").isNotNull())
           .select("rkey", F.col("fetched_at").alias("t"), F.lit(0).alias("_kind"), "page_id",
                   F.lit(None).cast("bigint").alias("request_id"),
                   F.struct("page_id", "etag", "last_modified").alias("_v")))
    reqs = kept.select("rkey", F.col("planned_at").alias("t"), F.lit(1).alias("_kind"),
                       F.lit(None).cast("bigint").alias("page_id"), "request_id",
                       F.lit(None).cast("struct<page_id:bigint,etag:string,last_modified:string>").alias("_v"))
    w = Window.partitionBy("rkey").orderBy("t", "_kind", "page_id").rowsBetween(Window.unboundedPreceding, 0)
    latest = (val.unionByName(reqs).withColumn("cond", F.last("_v", ignorenulls=True).over(w))
              .where(F.col("_kind") == 1).select("request_id", "cond"))
    df = fresh.join(latest, "request_id", "left")
    action = F.when(F.col("skip"), "reuse").when(F.col("cond").isNotNull(), "conditional").otherwise("send")
    cond = action == "conditional"
    return df.select("request_id", action.alias("action"),
                     F.when(F.col("skip"), F.col("page_id")).when(cond, F.col("cond.page_id")).alias("page_id"),
                     F.when(cond, F.col("cond.etag")).alias("if_none_match"),
                     F.when(cond, F.col("cond.last_modified")).alias("if_modified_since"))


def reuse_stats(spark: SparkSession, folder: str) -> DataFrame:
    pages = tables.pages(spark, folder)
    planned = tables.planned(spark, folder)
    kept = kept_requests(planned)
    fresh = fresh_matches(kept, pages).join(kept.select("request_id", "api_id"), "request_id")
    cond = conditional_hits(planned, pages).select("request_id").distinct().withColumn("_cond", F.lit(True))
    df = fresh.join(cond, "request_id", "left")
    req_stats = (df.rollup("api_id")
                 .agg(F.count("*").alias("requests"), F.count_if(F.col("skip")).alias("hits"),
                      F.count_if(~F.col("skip") & F.coalesce(F.col("_cond"), F.lit(False))).alias("conditional_hits"),
                      F.grouping("api_id").alias("_g")))
    share = (expiry(pages).rollup("api_id")
             .agg((F.count_if(F.col("reusable")) / F.count("*")).alias("cacheable_share"),
                  F.grouping("api_id").alias("_g")))
    out = req_stats.alias("r").join(share.alias("s"), F.col("r.api_id").eqNullSafe(F.col("s.api_id"))
                                    & (F.col("r._g") == F.col("s._g")), "left")
    hits, n = F.col("r.hits"), F.col("r.requests")
    return out.select(F.when(F.col("r._g") == 0, F.col("r.api_id")).alias("api_id"), n.alias("requests"),
                      hits.alias("hits"), (n - hits).alias("misses"),
                      F.when(n > 0, hits / n).otherwise(F.lit(0.0)).alias("hit_ratio"),
                      F.col("r.conditional_hits").alias("conditional_hits"), F.col("s.cacheable_share").alias("cacheable_share"))
