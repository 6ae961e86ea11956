"""Approximate percentiles and distinct counts stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest

from pagewise.plans import log_jobs
from tests import brute


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_users_within_error(spark, data_dir, folder):
    path = data_dir / folder
    ev = brute.table(path, "user_activity")
    ev["day"] = ev["ts"].dt.tz_convert("UTC").dt.date
    exact = ev.groupby(["api_id", "day"]).agg(events=("event_id", "nunique"), users=("user_key", "nunique"))
    got = {(r.api_id, r.day): (r.events, r.users) for r in log_jobs.distinct_users_approx(spark, str(path)).collect()}
    assert set(got) == set(exact.index)
    within, groups = 0, 0
    for key, row in exact.iterrows():
        events, users = got[key]
        assert events == row["events"]
        err = abs(users - row["users"]) / row["users"]
        assert err <= 0.15
        if row["users"] <= 100:
            assert users == row["users"]
        within += err <= 0.05
        groups += 1
    assert within >= 0.95 * groups


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latency_percentiles_within_rank_error(spark, data_dir, folder):
    path = data_dir / folder
    calls = brute.table(path, "call_log").drop_duplicates("request_id")
    calls = calls[calls["duration_ms"].notna()]
    calls["day"] = calls["ts"].dt.tz_convert("UTC").dt.date
    got = {(r.api_id, r.day): r for r in log_jobs.latency_percentiles_approx(spark, str(path)).collect()}
    for (api, day), g in calls.groupby(["api_id", "day"]):
        vals = sorted(int(v) for v in g["duration_ms"])
        n = len(vals)
        r = got[(api, day)]
        assert r.calls == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo, hi = max(1, target - math.floor(0.01 * n)), min(n, target + math.floor(0.01 * n))
            assert vals[lo - 1] <= v <= vals[hi - 1], (api, day, q, v)
