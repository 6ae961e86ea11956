"""Response reuse: the bucketed freshness join equals a plain join of every pair sharing a key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pagewise.plans import cache_jobs as CJ
from tests.compare import rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fresh_matches_equal_all_pairs(spark, data_dir, folder):
    path = str(data_dir / folder)
    planned = spark.read.parquet(f"{path}/planned_requests.parquet")
    pages = spark.read.parquet(f"{path}/api_pages.parquet")
    kept = CJ.kept_requests(planned)
    got = CJ.fresh_matches(kept, pages).select("request_id", "skip", "page_id")
    saved = CJ.expiry(pages).where(F.col("reusable")).select(
        "page_id", "fetched_at", "expires_at", CJ.request_key(F.col("api_id"), F.col("method"), F.col("request_url")).alias("rkey"))
    pairs = kept.select("request_id", "rkey", "planned_at").join(saved, "rkey").where(
        (F.col("fetched_at") <= F.col("planned_at")) & (F.col("planned_at") < F.col("expires_at")))
    best = pairs.groupBy("request_id").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    want = kept.select("request_id").join(best, "request_id", "left").select(
        "request_id", F.col("page_id").isNotNull().alias("skip"), "page_id")
    assert rows_of_spark(got) == rows_of_spark(want)


def test_long_lifetimes_use_coarse_buckets(spark):
    # Made-up saved responses: one short-lived, one for a day, one for a year.
    from datetime import datetime
    fetched = [datetime(2026, 11, 1), datetime(2026, 10, 31, 12), datetime(2026, 1, 1)]
    rows = [(i, "a", "GET", "https://h/x", 200, {"Cache-Control": [f"max-age={age}"]}, "{}", fetched[i])
            for i, age in enumerate([60, 86_400, 31_536_000])]
    pages = spark.createDataFrame(rows, "page_id long, api_id string, method string, request_url string, status int, "
                                        "response_headers map<string,array<string>>, body string, fetched_at timestamp")
    reqs = spark.createDataFrame([(1, "a", "GET", "https://h/x", datetime(2026, 11, 1, 0, 0, 30)),
                                  (2, "a", "GET", "https://h/x", datetime(2026, 11, 1, 11)),
                                  (3, "a", "GET", "https://h/x", datetime(2026, 12, 15)),
                                  (4, "a", "GET", "https://h/x", datetime(2027, 6, 1))],
                                 "request_id long, api_id string, method string, url string, planned_at timestamp")
    got = {r.request_id: r.page_id for r in CJ.fresh_matches(CJ.kept_requests(reqs), pages).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 4: None}
