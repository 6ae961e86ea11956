"""Throttles, breaker episodes, streaks and alert suppression against plain-Python simulations."""

from __future__ import annotations

import pytest

from pagewise.functions import errors as E
from pagewise.plans import log_jobs
from tests import brute

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_outage_episodes(spark, data_dir, folder):
    path = data_dir / folder
    from pyspark.sql import functions as F
    calls = log_jobs.categorized_calls(log_jobs.distinct_calls(spark, str(path)))
    rows = [r.asDict() for r in calls.withColumn("ts_us", F.unix_micros("ts")).collect()]
    want = {("breaker",) + e for e in brute.episodes(
        rows, lambda c: not c["success"] and c["category"] in ("TRANSIENT", "RATE_LIMIT"), 5, 30_000_000)}
    want |= {("service",) + e for e in brute.episodes(rows, lambda c: not c["success"], 10, 300_000_000)}
    got = log_jobs.outage_episodes(spark, str(path)).select(
        "variant", "api_id", F.unix_micros("start").alias("s"), F.unix_micros("end").alias("e"), "failures").collect()
    assert {tuple(r) for r in got} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_suppress_repeats(spark, data_dir, folder):
    path = data_dir / folder
    from pyspark.sql import functions as F
    alerts = log_jobs.threshold_alerts(spark, str(path)).withColumn("ts_us", F.unix_micros("ts"))
    want = set(brute.quiet([r.asDict() for r in alerts.collect()], 900_000_000))
    got = {(r.request_id, r.alert_type) for r in log_jobs.suppress_repeats(spark, str(path)).collect()}
    assert got == want


def test_streaks_cross_bucket_edges(spark):
    # Made-up calls: failures that run across hour buckets and a success that resets the streak.
    from pagewise.operators import streaks as ST
    seq = [(0, False), (1, False), (59, False), (61, True), (62, False), (119, False), (121, False), (200, False)]
    rows = [(i, "api", f"2026-11-01 {m // 60:02d}:{m % 60:02d}:00", ok, 100 * (i + 1)) for i, (m, ok) in enumerate(seq)]
    df = spark.createDataFrame(rows, "request_id long, api_id string, ts string, success boolean, duration_ms long")
    df = df.withColumn("ts", df.ts.cast("timestamp"))
    got = {r.request_id: (r.streak, r.calls, r.mean_ms) for r in ST.running_call_state(df).collect()}
    streak, total, out = 0, 0, {}
    for i, (_, ok) in enumerate(seq):
        streak = 0 if ok else streak + 1
        total += 100 * (i + 1)
        out[i] = (streak, i + 1, total // (i + 1))
    assert got == out


def test_retry_ranges(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(404, None, "404,500-503"), (501, None, "404, 500-503"), (505, None, "404,500-503"),
                                (450, None, None), (300, None, " "), (302, "java.io.IOException", "x,y"),
                                (None, "java.net.ConnectException", "500-"), (None, "java.lang.Foo", "500-"),
                                (429, None, "500-599")],
                               "status int, error_type string, codes string")
    got = [r[0] for r in df.select(E.retryable(F.col("status"), F.col("error_type"), F.col("codes"))).collect()]
    assert got == [True, True, False, True, False, False, True, False, True]
