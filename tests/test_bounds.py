"""Jobs that must not stop short: deep endpoint chains, large bodies, long numbers, repeated loads."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from pagewise.functions import json as J
from pagewise.operators.batches import process_batches
from pagewise.plans import error_jobs
from pagewise.session import checkpoint_root


def test_large_bodies_reach_the_callback_whole(spark):
    body = json.dumps({"data": [{"id": i, "text": "x" * 50} for i in range(5000)]})
    row = process_batches(spark.createDataFrame([(1, body)], "page_id bigint, body string")).collect()
    assert [(r["count"], r.error, r.chunk_chars) for r in row] == [(5000, False, len(body))]


def test_number_text(spark):
    rows = [('12345678901234567890', "12345678901234567890", 12345678901234567890.0), ('222.0', "222.0", 222.0), ('"NaN"', "NaN", None),
            ('"12d"', "12d", None), ('" 1.5e3 "', " 1.5e3 ", 1500.0), ('-7', "-7", -7.0)]
    df = spark.createDataFrame([(r[0],) for r in rows], "j string").withColumn("v", F.parse_json("j"))
    found = {r.j: (r.t, r.n) for r in df.select("j", J.text(F.col("v")).alias("t"), J.number(F.col("v")).alias("n")).collect()}
    assert found == {j: (t, n) for j, t, n in rows}


def test_cluster_needs_a_shared_folder():
    class Session:
        """Stands for a session on a cluster without a checkpoint folder."""
        master = "spark://host:7077"
        conf = {}

        @property
        def sparkContext(self):
            return self

        def getCheckpointDir(self):
            return None

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())


def test_each_segment_of_digits_is_an_index_or_a_key(spark):
    doc = json.dumps({"data": [{"2024": {"7": ["a", "b"]}}, 5], "3": {"4": "c"}})
    want = {"/data/0/2024/7/1": "b", "/data/1": "5", "/3/4": "c", "/data/2024": None, "/data/0/2024/8/1": None}
    df = spark.createDataFrame([(doc, p) for p in want], "j string, p string").withColumn("v", F.parse_json("j"))
    assert {r.p: r.t for r in df.select("p", J.text(J.at_pointer(F.col("v"), F.col("p"))).alias("t")).collect()} == want
    row = df.limit(1).select(*[J.text(J.at_pointer(F.col("v"), p)).alias(p) for p in want]).first()
    assert row.asDict() == want


def test_split_errors_keeps_bad_pages_and_reports_failures(spark, data_dir, scratch):
    folder, out = str(data_dir / "sf0.01"), f"{scratch}/split"
    bad = {r.page_id: r.api_id for r in error_jobs.split_errors(spark, folder, out).where("not ok").collect()}
    assert bad and {r.page_id for r in spark.read.parquet(f"{out}/dead_letters").collect()} == set(bad)
    tolerance = {r.api_id: r.error_tolerance for r in spark.read.parquet(f"{folder}/api_endpoints.parquet").collect()}
    strict = {api for api in bad.values() if tolerance[api] != "IGNORE"}
    failures = {r.api_id: r.page_id for r in spark.read.parquet(f"{out}/failures").collect()}
    assert failures == {api: min(p for p, a in bad.items() if a == api) for api in strict} != {}
    with pytest.raises(error_jobs.ToleranceError):
        error_jobs.split_errors(spark, folder, f"{scratch}/strict", stop=True)
    assert spark.read.parquet(f"{scratch}/strict/failures").count() == len(strict)


def without_nulls(value):
    if isinstance(value, dict):
        return {k: without_nulls(v) for k, v in value.items() if v is not None}
    return [without_nulls(v) for v in value] if isinstance(value, list) else value
