"""Readers for the landed tables of an API loader.

Each reader takes the folder that holds the tables and returns a DataFrame
straight from Parquet, so Catalyst can prune columns and push filters into the
scan. Timestamps are read as they are stored (UTC instants).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagewise.session import configure

# Tables a loader deployment keeps: two configuration tables and six landed ones.
CONFIG_TABLES = ("api_endpoints", "rate_tiers")
LANDED_TABLES = ("fetch_targets", "api_pages", "offset_commits", "planned_requests",
                 "call_log", "user_activity")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table ``name`` stored as ``{folder}/{name}.parquet``.

    The session gets the settings the jobs rely on first (UTC time, Variant
    parsing that keeps a repeated key's last value, adaptive execution).
    """
    configure(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def endpoints(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_endpoints")


def rate_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rate_tiers")


def targets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_targets")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_pages")


def commits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "offset_commits")


def planned(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "planned_requests")


def calls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "call_log")


def activity(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_activity")
