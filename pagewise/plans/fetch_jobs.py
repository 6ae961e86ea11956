"""Fetching: send planned requests, replay them against landed pages, and plan requests for pages that were lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.functions import errors as E
from pagewise.functions import json as J
from pagewise.operators import records as R
from pagewise.plans.cache_jobs import request_key
from pagewise.sources import http
from pagewise.sources import tables

#: Tries for a request: the first one and five repeats.
TRIES = 6


def fetch(spark: SparkSession, folder: str, transport: http.Transport | None = None,
          policy: http.RetryPolicy | None = None) -> DataFrame:
    """Send every planned request, with its endpoint's retry codes; one row per request, failures included."""
    codes = tables.endpoints(spark, folder).select("api_id", "retry_codes")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return http.fetch_requests(tables.planned(spark, folder).join(codes, "api_id", "left"), transport, policy, partitions=n)


def replay_requests(requests: DataFrame, pages: DataFrame, endpoints: DataFrame) -> DataFrame:
    """What each planned request gets when landed pages answer instead of the API, with the retries of a live fetch.

    Pages with the request's target, request key and body answer one try each, in the order in which they landed; after the last
    one it answers all further tries. A request that no page answers fails as if nothing listened. Which page ends the tries is
    decided on narrow rows; bodies are read for these pages alone.
    """
    key = ["target_id", "rkey", "sent"]
    sent = F.coalesce(F.concat(F.lit("="), "request_body"), F.lit(""))
    answers = (pages.select("page_id", "target_id", request_key(F.col("api_id"), F.col("method"), F.col("request_url")).alias("rkey"),
                            sent.alias("sent"), "api_id", "fetched_at", "status", "error_type").dropDuplicates(["page_id"])
               .join(endpoints.select("api_id", "retry_codes"), "api_id", "left"))
    again = ~R.http_ok(F.col("status")) & E.retryable(F.col("status"), F.col("error_type"), F.col("retry_codes"))
    in_order = Window.partitionBy(*key).orderBy("fetched_at", "page_id")
    tried = answers.withColumns({"n": F.row_number().over(in_order), "again": again}).where(F.col("n") <= TRIES)
    last = F.coalesce(F.min_by("page_id", F.when(~F.col("again"), F.col("n"))), F.max_by("page_id", "n"))
    ends = tried.groupBy(*key).agg(last.alias("page_id"), F.coalesce(F.min(F.when(~F.col("again"), F.col("n"))), F.lit(TRIES)).alias("attempts"))
    asked = requests.select("request_id", "target_id", request_key(F.col("api_id"), F.col("method"), F.col("url")).alias("rkey"),
                            F.coalesce(F.concat(F.lit("="), "body"), F.lit("")).alias("sent")).join(ends, key, "left")
    answered = (pages.join(ends.select("page_id"), "page_id", "left_semi").dropDuplicates(["page_id"])
                .select("page_id", "status", "response_headers", "body", "error_type"))
    none = F.col("page_id").isNull()
    return asked.join(answered, "page_id", "left").select(
        "request_id", R.http_ok(F.col("status")).alias("ok"), F.coalesce("attempts", F.lit(TRIES)).cast("int").alias("attempts"), "page_id",
        "status", "response_headers", "body", F.when(none, "java.net.ConnectException").otherwise(F.col("error_type")).alias("error_type"))


def fetch_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Every planned request, answered by the landed pages."""
    return replay_requests(tables.planned(spark, folder), tables.pages(spark, folder), tables.endpoints(spark, folder))


def backfill_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that a target's resume position has passed although they never loaded, with the request to send again.

    A page is 'unreadable' if an answer with a good status was no JSON, 'failed' if no answer had one, and 'missing' if nothing
    landed. Expected are all page numbers up to the largest one seen in the run.
    """
    pages, commits = tables.pages(spark, folder), tables.commits(spark, folder)
    at = commits.groupBy("target_id").agg(F.max(F.struct("run_id", "page_no")).alias("at"))
    page = ["target_id", "run_id", "page_no"]
    # copies of a page agree in all of this, so they change neither the flags nor the latest request
    ok = R.http_ok(F.col("status"))
    latest = F.max_by(F.struct("request_url", "method", "request_body"), F.struct("fetched_at", "page_id"))
    seen = pages.groupBy(*page).agg(
        F.bool_or(ok & J.parse_body(F.col("body")).isNotNull()).alias("good"), F.bool_or(ok).alias("answered"), latest.alias("request"),
        F.count_distinct("page_id").alias("attempts"))
    runs = pages.select(*page).union(commits.select(*page)).groupBy("target_id", "run_id").agg(F.max("page_no").alias("last"))
    # pages after the position are not looked for, however many there are
    passed = (runs.join(at, "target_id").where(F.col("run_id") <= F.col("at.run_id"))
              .withColumn("last", F.when(F.col("run_id") == F.col("at.run_id"), F.least("last", "at.page_no")).otherwise(F.col("last")))
              .where("last >= 1").select("target_id", "run_id", F.explode(F.sequence(F.lit(1).cast("bigint"), "last")).alias("page_no")))
    lost = passed.join(seen, page, "left").where(~F.coalesce("good", F.lit(False)))
    reason = F.when(F.col("attempts").isNull(), "missing").when(F.col("answered"), "unreadable").otherwise("failed")
    return lost.select(*page, reason.alias("reason"), "request.request_url", "request.method", "request.request_body",
                       F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"))
