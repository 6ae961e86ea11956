"""Failure jobs: classification, retry selection and planning, redaction, error splits, dead letters."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.functions import errors as E
from pagewise.functions import redact as X
from pagewise.operators import records as R
from pagewise.plans import load_jobs
from pagewise.session import scratch_path
from pagewise.sinks import dead_letters as DL
from pagewise.sources import tables


log = logging.getLogger(__name__)


class ToleranceError(RuntimeError):
    """Raised when an endpoint with FAIL tolerance has a page that cannot be read."""


def failed_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Failed calls once: rows with equal request_id are copies."""
    return tables.calls(spark, folder).where(~F.col("success")).dropDuplicates(["request_id"])


def classify_errors(spark: SparkSession, folder: str) -> DataFrame:
    calls = failed_calls(spark, folder)
    return calls.select("request_id", "api_id",
                        E.error_category(F.col("status"), F.col("error_type"), F.col("error_message")).alias("category"))


def classify_connection_errors(spark: SparkSession, folder: str) -> DataFrame:
    calls = failed_calls(spark, folder)
    return calls.select("request_id", E.connection_diagnosis(F.col("error_type"), F.col("error_message")).alias("diagnosis"),
                        E.connection_severity(F.col("error_type")).alias("severity"))


def select_retryable(spark: SparkSession, folder: str) -> DataFrame:
    calls = failed_calls(spark, folder).join(tables.endpoints(spark, folder).select("api_id", "retry_codes"),
                                             "api_id", "left")
    keep = E.retryable(F.col("status"), F.col("error_type"), F.col("retry_codes"))
    return calls.where(keep).select("request_id", "api_id", "status", "error_type")


def retry_plan(spark: SparkSession, folder: str, max_attempts: int = 6) -> DataFrame:
    """Page requests whose last attempt failed, never succeeded, are retryable and have tries left."""
    eps, pages = tables.endpoints(spark, folder), tables.pages(spark, folder)
    rows = R.distinct_pages(pages).drop("body", "response_headers", "request_headers")
    key = ["target_id", "run_id", "page_no"]
    last = F.max_by(F.struct("request_url", "method", "request_body", "attempts", "status", "error_type", "api_id"),
                    F.struct("fetched_at", "page_id"))
    groups = (rows.groupBy(*key)
              .agg(F.count_if(R.http_ok(F.col("status"))).alias("_ok"), last.alias("l"))
              .where(F.col("_ok") == 0).select(*key, "l.*"))
    groups = groups.join(eps.select("api_id", "retry_codes"), "api_id", "left")
    keep = E.retryable(F.col("status"), F.col("error_type"), F.col("retry_codes")) & (F.col("attempts") < max_attempts)
    return groups.where(keep).select(*key, "request_url", "method", "request_body",
                                     F.col("attempts").alias("attempts_so_far"),
                                     (F.col("attempts") + 1).alias("next_attempt"), "status", "error_type")


def redact_log(spark: SparkSession, folder: str) -> DataFrame:
    req = tables.planned(spark, folder)
    return req.select("request_id", X.mask_headers(F.col("headers")).alias("headers"),
                      X.cut_log_body(F.col("body")).alias("body"))


def error_split(pages: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Every distinct 2xx page with ok and error (DATA_FORMAT when the body is not JSON)."""
    readable = R.readable_pages(pages)
    df = readable.join(endpoints.select("api_id", "error_tolerance"), "api_id", "left")
    ok = F.col("doc").isNotNull()
    return df.select("page_id", "api_id", ok.alias("ok"),
                     F.when(~ok, F.lit("DATA_FORMAT")).alias("error"), "error_tolerance")


def check_tolerance(split: DataFrame) -> None:
    """Stop with an error naming a bad page of an endpoint whose tolerance is FAIL."""
    bad = split.where(~F.col("ok") & (F.coalesce(F.col("error_tolerance"), F.lit("FAIL")) == "FAIL"))
    first = bad.select("page_id", "api_id").limit(1).collect()
    if first:
        raise ToleranceError(f"page {first[0]['page_id']} of endpoint {first[0]['api_id']} "
                             f"cannot be read and the endpoint does not tolerate errors")


def tolerance_failures(split: DataFrame) -> DataFrame:
    """Endpoints that do not tolerate errors but have bad pages: api_id, page_id (the smallest) and bad_pages."""
    bad = split.where(~F.col("ok") & (F.coalesce(F.col("error_tolerance"), F.lit("FAIL")) == "FAIL"))
    return bad.groupBy("api_id").agg(F.min("page_id").alias("page_id"), F.count("*").alias("bad_pages"))


def split_errors(spark: SparkSession, folder: str, out_root: str | None = None, stop: bool = False) -> DataFrame:
    """Good and erring pages of every endpoint.

    Bad pages are written as dead letters under ``out_root``, and a table ``failures`` there names a bad page for each
    endpoint that does not tolerate errors. Such a failure is logged; with ``stop`` it raises ``ToleranceError``.
    """
    eps, pages = tables.endpoints(spark, folder), tables.pages(spark, folder)
    out_root = out_root or scratch_path(spark, "error_split")
    DL.write_dead_letters(load_jobs.load_dead_letters(pages, eps), f"{out_root}/dead_letters", mode="errorifexists")
    split = error_split(pages, eps)
    failures = tolerance_failures(split)
    failures.write.parquet(f"{out_root}/failures")
    failures = spark.read.schema(failures.schema).parquet(f"{out_root}/failures")
    for row in failures.toLocalIterator():
        log.error("endpoint %s does not tolerate errors, but page %s cannot be read", row.api_id, row.page_id)
    if stop:
        check_tolerance(split)
    return split.select("page_id", "api_id", "ok", "error")


def dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    eps, pages = tables.endpoints(spark, folder), tables.pages(spark, folder)
    rows = R.distinct_pages(pages).withColumn("_ok", R.http_ok(F.col("status")))
    rows = rows.withColumn("_unreadable", F.col("_ok") & F.try_parse_json(F.col("body")).isNull())
    failed = rows.where(~F.col("_ok") | F.col("_unreadable")).join(eps.select("api_id", "topic"), "api_id", "left")
    return DL.page_dead_letters(failed, F.col("_unreadable"))


def key_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    return DL.dead_letter_keys(failed_calls(spark, folder))


def newest_first(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
