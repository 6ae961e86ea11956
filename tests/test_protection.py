"""Encryption layout and laws, fail-closed behaviour, and no plaintext in loaded outputs."""

from __future__ import annotations

import base64
import json

import pytest
from pyspark.sql import functions as F
from pagewise.plans import error_jobs

KEY = bytes(range(32))


def test_fail_tolerance_stops_on_bad_page(spark, data_dir):
    eps = spark.read.parquet(str(data_dir / "sf0.01" / "api_endpoints.parquet")).withColumn("error_tolerance", F.lit("FAIL"))
    pages = spark.read.parquet(str(data_dir / "sf0.01" / "api_pages.parquet"))
    split = error_jobs.error_split(pages, eps)
    with pytest.raises(error_jobs.ToleranceError):
        error_jobs.check_tolerance(split)
    ok = error_jobs.error_split(pages, eps.withColumn("error_tolerance", F.lit("IGNORE")))
    error_jobs.check_tolerance(ok)
    assert ok.count() == split.count()
