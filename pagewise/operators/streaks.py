"""Running per-endpoint call state (failure streak, error rate, mean latency) at scale.

A running value over an endpoint's whole history would put every call of a busy
endpoint into one window partition. Instead each endpoint's history is cut into
time buckets:

1. inside each (endpoint, bucket) partition, window functions give running
   counts, sums and the streak since the bucket's last success;
2. a per-bucket summary (a few numbers per bucket) is prefix-summed per endpoint
   to give what carries into each bucket, including the failure streak running
   across bucket edges;
3. bucket-local values plus the carry give the exact running values.

Work spreads over (endpoint, bucket) partitions; only the small summary is
ordered per endpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_S = 3600


def running_call_state(calls: DataFrame, bucket_s: int = DEFAULT_BUCKET_S, carry: DataFrame | None = None) -> DataFrame:
    """Add streak, calls, error_rate and mean_ms after each call (per api_id, by ts then request_id).

    ``calls`` needs api_id, request_id, ts, success and duration_ms (NULL adds 0).
    ``carry`` (api_id, n0, s0, d0, streak0) gives the state before the first call
    of each endpoint, for continuing a history computed earlier. The raw running
    totals come out as ``successes`` and ``duration_total``.
    """
    b_us = bucket_s * 1_000_000
    df = calls.withColumn("_b", F.floor(F.unix_micros(F.col("ts")) / F.lit(b_us)).cast("bigint"))
    w = (Window.partitionBy("api_id", "_b").orderBy("ts", "request_id")
         .rowsBetween(Window.unboundedPreceding, 0))
    fail = (~F.col("success")).cast("bigint")
    df = (df.withColumn("_n", F.count(F.lit(1)).over(w))
          .withColumn("_f", F.sum(fail).over(w))
          .withColumn("_s", F.sum(F.col("success").cast("bigint")).over(w))
          .withColumn("_d", F.sum(F.coalesce(F.col("duration_ms"), F.lit(0))).over(w))
          .withColumn("_f_at_succ", F.last(F.when(F.col("success"), F.col("_f")), ignorenulls=True).over(w)))

    summary = (df.groupBy("api_id", "_b")
               .agg(F.max("_n").alias("n"), F.max("_f").alias("fail"), F.max("_s").alias("succ"),
                    F.max("_d").alias("dur"), F.max("_f_at_succ").alias("f_at_last_succ")))
    wb = Window.partitionBy("api_id").orderBy("_b")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    summary = (summary
               .withColumn("trailing", F.when(F.col("succ") > 0, F.col("fail") - F.col("f_at_last_succ")))
               .withColumn("c_n", F.coalesce(F.sum("n").over(before), F.lit(0)))
               .withColumn("c_s", F.coalesce(F.sum("succ").over(before), F.lit(0)))
               .withColumn("c_d", F.coalesce(F.sum("dur").over(before), F.lit(0)))
               .withColumn("c_f", F.coalesce(F.sum("fail").over(before), F.lit(0)))
               .withColumn("_cf_incl", F.col("c_f") + F.col("fail"))
               .withColumn("_last_s", F.last(F.when(F.col("succ") > 0, F.struct("trailing", "_cf_incl")),
                                             ignorenulls=True).over(before))
               .withColumn("streak_in", F.when(F.col("_last_s").isNull(), F.col("c_f"))
                           .otherwise(F.col("_last_s.trailing") + F.col("c_f") - F.col("_last_s._cf_incl")))
               .select("api_id", "_b", "c_n", "c_s", "c_d", "streak_in", "_last_s"))
    if carry is not None:
        c = carry.select("api_id", "n0", "s0", "d0", "streak0")
        summary = (summary.join(c, "api_id", "left").na.fill(0, ["n0", "s0", "d0", "streak0"])
                   .withColumn("c_n", F.col("c_n") + F.col("n0")).withColumn("c_s", F.col("c_s") + F.col("s0"))
                   .withColumn("c_d", F.col("c_d") + F.col("d0"))
                   .withColumn("streak_in", F.when(F.col("_last_s").isNull(), F.col("streak_in") + F.col("streak0"))
                               .otherwise(F.col("streak_in"))))
    summary = summary.select("api_id", "_b", "c_n", "c_s", "c_d", "streak_in")

    out = df.join(summary, ["api_id", "_b"], "left")
    calls_so_far = F.col("c_n") + F.col("_n")
    streak = F.when(F.col("_f_at_succ").isNull(), F.col("streak_in") + F.col("_f")).otherwise(
        F.col("_f") - F.col("_f_at_succ"))
    return (out.withColumn("streak", streak.cast("bigint"))
            .withColumn("calls", calls_so_far.cast("bigint"))
            .withColumn("error_rate", 1 - (F.col("c_s") + F.col("_s")) / calls_so_far)
            .withColumn("mean_ms", F.floor((F.col("c_d") + F.col("_d")) / calls_so_far).cast("bigint"))
            .withColumn("successes", (F.col("c_s") + F.col("_s")).cast("bigint"))
            .withColumn("duration_total", (F.col("c_d") + F.col("_d")).cast("bigint"))
            .drop("_b", "_n", "_f", "_s", "_d", "_f_at_succ", "c_n", "c_s", "c_d", "streak_in"))


def threshold_alerts(state: DataFrame, rate: float = 0.10, latency_ms: int = 5000, streak: int = 5) -> DataFrame:
    """Alerts raised after each call: high error rate or mean latency (WARNING), a long streak (CRITICAL)."""
    alerts = F.array(
        F.when(F.col("error_rate") > rate, F.struct(F.lit("HIGH_ERROR_RATE").alias("t"), F.lit("WARNING").alias("s"))),
        F.when(F.col("mean_ms") > latency_ms, F.struct(F.lit("HIGH_RESPONSE_TIME").alias("t"), F.lit("WARNING").alias("s"))),
        F.when(F.col("streak") > streak, F.struct(F.lit("CONSECUTIVE_FAILURES").alias("t"), F.lit("CRITICAL").alias("s"))))
    return (state.select("request_id", "api_id", "ts", F.explode(F.filter(alerts, lambda a: a.isNotNull())).alias("a"))
            .select("request_id", "api_id", "ts", F.col("a.t").alias("alert_type"), F.col("a.s").alias("severity")))
