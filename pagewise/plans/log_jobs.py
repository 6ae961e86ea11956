"""Request-log analytics: statistics, errors, throughput, health, SLAs, streaks, alerts, outages.

All start from ``call_log`` with repeated rows removed by request_id. Aggregates
use Spark's partial (map-side) aggregation; exact percentiles use a
discrete-percentile aggregate whose state is one count per distinct latency value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.functions import errors as E
from pagewise.operators import keyed as K
from pagewise.operators import streaks as ST
from pagewise.sources import tables

AS_OF = "2026-12-01 00:00:00"


def distinct_calls(spark: SparkSession, folder: str) -> DataFrame:
    return tables.calls(spark, folder).dropDuplicates(["request_id"])


def call_stats(calls: DataFrame) -> DataFrame:
    """Per api_id plus an overall row (api_id NULL): counts, success %, latency, last success."""
    agg = (calls.rollup("api_id")
           .agg(F.count("*").alias("total"), F.count_if(F.col("success")).alias("succeeded"),
                F.count_if(~F.col("success")).alias("failed"),
                F.avg("duration_ms").alias("avg_ms"), F.min("duration_ms").alias("min_ms"),
                F.max("duration_ms").alias("max_ms"),
                F.max(F.when(F.col("success"), F.col("ts"))).alias("last_success"),
                F.grouping_id().alias("_g")))
    pct = F.when(F.col("total") > 0, 100.0 * F.col("succeeded") / F.col("total")).otherwise(F.lit(0.0))
    return agg.withColumn("success_pct", pct).withColumn(
        "api_id", F.when(F.col("_g") == 0, F.col("api_id")))


def request_stats(spark: SparkSession, folder: str) -> DataFrame:
    s = call_stats(distinct_calls(spark, folder))
    return s.select("api_id", "total", "succeeded", "failed", "success_pct", "avg_ms", "min_ms", "max_ms",
                    "last_success")


def error_stats(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    calls = distinct_calls(spark, folder)
    totals = calls.rollup("api_id").agg(F.count("*").alias("_calls"), F.grouping("api_id").alias("_ga"))
    failed = calls.where(~F.col("success")).select(
        "api_id", "ts",
        E.error_category(F.col("status"), F.col("error_type"), F.col("error_message")).alias("category"),
        F.coalesce(F.col("error_type"), F.concat(F.lit("HTTP_"), F.col("status").cast("string"))).alias("type"))
    g = (failed.groupingSets([["api_id", "category"], ["api_id", "type"], ["api_id"], []], "api_id", "category", "type")
         .agg(F.count("*").alias("errors"), F.max("ts").alias("last_error"),
              F.grouping("api_id").alias("_ga"), F.grouping("category").alias("_gc"), F.grouping("type").alias("_gt")))
    # the overall group divides by all calls, an endpoint's groups by that endpoint's calls
    g = g.alias("g").join(totals.alias("t"), F.col("g.api_id").eqNullSafe(F.col("t.api_id"))
                          & (F.col("g._ga") == F.col("t._ga")), "left").select("g.*", "t._calls")
    denom = F.col("_calls")
    since = F.floor((F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("last_error"))) / 1_000_000)
    return g.select(F.when(F.col("_ga") == 0, F.col("api_id")).alias("api_id"),
                    F.when(F.col("_gc") == 0, F.col("category")).alias("category"),
                    F.when(F.col("_gt") == 0, F.col("type")).alias("type"),
                    "errors", (F.col("errors") / denom).alias("error_rate"), "last_error",
                    since.cast("bigint").alias("since_last_error_s"))


def hourly_throughput(calls: DataFrame) -> DataFrame:
    agg = (calls.groupBy("api_id", F.window("ts", "1 hour").alias("w"))
           .agg(F.count("*").alias("requests"), F.sum("records").cast("bigint").alias("records"),
                F.sum("bytes").cast("bigint").alias("bytes")))
    return agg.select("api_id", F.col("w.start").alias("window_start"), "requests", "records", "bytes",
                      (F.col("requests") / 3600.0).alias("requests_per_s"),
                      (F.col("records") / 3600.0).alias("records_per_s"),
                      (F.col("bytes") / 3600.0).alias("bytes_per_s"))


def throughput(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_throughput(distinct_calls(spark, folder))


def categorized_calls(calls: DataFrame) -> DataFrame:
    return calls.withColumn("category", E.error_category(F.col("status"), F.col("error_type"), F.col("error_message")))


def outage_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return K.outage_episodes(categorized_calls(distinct_calls(spark, folder)))


def failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    state = ST.running_call_state(distinct_calls(spark, folder))
    return state.select("request_id", "api_id", "ts", "streak", "calls", "error_rate", "mean_ms")


def threshold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return ST.threshold_alerts(ST.running_call_state(distinct_calls(spark, folder)))


def suppress_repeats(spark: SparkSession, folder: str) -> DataFrame:
    alerts = ST.threshold_alerts(ST.running_call_state(distinct_calls(spark, folder)))
    return K.suppress_repeats(alerts)


def endpoint_health(endpoints: DataFrame, calls: DataFrame, as_of: str) -> DataFrame:
    """Per configured endpoint: requests, success %, breaker state at ``as_of`` and a verdict."""
    before = calls.where(F.col("ts") < F.lit(as_of).cast("timestamp"))
    stats = (before.groupBy("api_id").agg(F.count("*").alias("requests"),
                                          F.count_if(F.col("success")).alias("_ok"),
                                          F.max(F.when(F.col("success"), F.col("ts"))).alias("_last_ok")))
    episodes = K.outage_episodes(categorized_calls(before), ("breaker",)).where(F.col("end").isNull())
    open_ = episodes.select("api_id").distinct().withColumn("breaker_open", F.lit(True))
    df = (endpoints.select("api_id").join(stats, "api_id", "left").join(open_, "api_id", "left")
          .withColumn("requests", F.coalesce(F.col("requests"), F.lit(0)).cast("bigint"))
          .withColumn("breaker_open", F.coalesce(F.col("breaker_open"), F.lit(False)))
          .withColumn("success_pct", F.when(F.col("requests") > 0, 100.0 * F.col("_ok") / F.col("requests"))
                      .otherwise(F.lit(0.0))))
    status = (F.when(F.col("breaker_open"), "DOWN").when(F.col("requests") == 0, "UNKNOWN")
              .when(F.col("success_pct") >= 95, "UP").when(F.col("success_pct") >= 85, "DEGRADED")
              .otherwise("DOWN"))
    return df.withColumn("status", status)


def api_health(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    h = endpoint_health(tables.endpoints(spark, folder), distinct_calls(spark, folder), as_of)
    return h.select("api_id", "requests", "success_pct", "breaker_open", "status")


def overall_health(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    h = endpoint_health(tables.endpoints(spark, folder), distinct_calls(spark, folder), as_of)
    agg = h.agg(F.count("*").alias("endpoints"), F.count_if(F.col("status") == "DOWN").alias("unhealthy"),
                F.count_if(F.col("status") == "DEGRADED").alias("_degraded"),
                F.count_if(F.col("status") == "UP").alias("_up"), F.max("_last_ok").alias("_last_ok"))
    age = F.floor((F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("_last_ok"))) / 1_000_000)
    worst = (F.when(F.col("unhealthy") > 0, "DOWN").when(F.col("_degraded") > 0, "DEGRADED")
             .when(F.col("_up") > 0, "UP").otherwise("UNKNOWN"))
    fresh = (F.when(F.col("_last_ok").isNull(), "UNHEALTHY").when(F.col("age") < 300, "HEALTHY")
             .when(F.col("age") < 600, "DEGRADED").otherwise("UNHEALTHY"))
    vote = (F.when(F.col("unhealthy") == 0, "HEALTHY").when(F.col("unhealthy") * 2 < F.col("endpoints"), "DEGRADED")
            .otherwise("UNHEALTHY"))
    return (agg.withColumn("age", age.cast("bigint"))
            .select(worst.alias("worst"), fresh.alias("freshness"), vote.alias("vote"), "endpoints", "unhealthy",
                    F.col("age").alias("last_success_age_s")))


def sla_report(spark: SparkSession, folder: str, p95_limit_ms: int = 5000, max_error_rate: float = 0.001) -> DataFrame:
    calls = distinct_calls(spark, folder).withColumn("day", F.to_date("ts"))
    agg = (calls.groupBy("api_id", "day")
           .agg(F.count("*").alias("requests"), F.count_if(~F.col("success")).alias("_failed"),
                F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY duration_ms)").alias("_p95")))
    p95 = F.col("_p95").cast("bigint")
    rate = F.col("_failed") / F.col("requests")
    return agg.select("api_id", "day", "requests", rate.alias("error_rate"), p95.alias("p95_ms"),
                      (p95 < p95_limit_ms).alias("latency_ok"), (rate < max_error_rate).alias("errors_ok"),
                      F.coalesce((p95 < p95_limit_ms) & (rate < max_error_rate), F.lit(False)).alias("meets"))


def latency_percentiles_approx(spark: SparkSession, folder: str, accuracy: int = 1000) -> DataFrame:
    """Per endpoint and day: p50/p95/p99 from Spark's quantile sketch (rank error about n/accuracy)."""
    calls = distinct_calls(spark, folder).where(F.col("duration_ms").isNotNull()).withColumn("day", F.to_date("ts"))
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    agg = calls.groupBy("api_id", "day").agg(F.count("*").alias("calls"), q.alias("q"))
    return agg.select("api_id", "day", "calls", F.col("q")[0].cast("bigint").alias("p50"),
                      F.col("q")[1].cast("bigint").alias("p95"), F.col("q")[2].cast("bigint").alias("p99"),
                      (F.col("q")[1] < 5000).alias("meets_target"))


def distinct_users_approx(spark: SparkSession, folder: str, lg_k: int = 12) -> DataFrame:
    """Distinct users per endpoint and day from mergeable HLL sketches (exact-size lists for small groups)."""
    ev = tables.activity(spark, folder).withColumn("day", F.to_date("ts"))
    agg = ev.groupBy("api_id", "day").agg(F.count_distinct("event_id").alias("events"),
                                           F.hll_sketch_agg("user_key", lg_k).alias("_sk"))
    return agg.select("api_id", "day", "events", F.hll_sketch_estimate("_sk").alias("users"))
