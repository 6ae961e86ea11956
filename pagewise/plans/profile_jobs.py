"""Cross-endpoint jobs: one stacked record table, record shapes, saved-response reads, chunk callbacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.functions import json as J
from pagewise.functions import shapes as SH
from pagewise.operators import batches as B
from pagewise.operators import records as R
from pagewise.operators import schemas
from pagewise.sources import responses as RS
from pagewise.sources import tables


def union_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """All endpoints' records stacked by column name; unreadable pages are skipped, not fatal."""
    recs = R.records_of(tables.pages(spark, folder), tables.endpoints(spark, folder))
    r = F.col("record")
    amount = F.coalesce(*[J.number(J.field(r, f)) for f in ("total", "price", "amount")])
    changed = F.coalesce(*[J.text(J.field(r, f)) for f in ("updated_at", "modifiedon", "created_at")])
    return recs.select("page_id", F.col("pos").cast("int").alias("pos"), "api_id",
                       J.text(J.field(r, "id")).alias("id"), J.text(J.field(r, "name")).alias("name"),
                       amount.alias("amount"), changed.alias("changed"))


def schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    recs = R.records_of(tables.pages(spark, folder), tables.endpoints(spark, folder))
    shaped = recs.select("api_id", "fetched_at", SH.record_shape(J.json_text(F.col("record"))).alias("shape"))
    agg = shaped.groupBy("api_id", "shape").agg(F.count("*").alias("records"), F.min("fetched_at").alias("first_seen"))
    w = Window.partitionBy("api_id")
    return agg.withColumn("shapes", F.count("*").over(w))


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    return RS.profile(RS.read_parquet(spark, f"{folder.rstrip('/')}/api_pages.parquet"))


def process_batches(spark: SparkSession, folder: str) -> DataFrame:
    return B.process_batches(tables.pages(spark, folder))


def infer_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """One merged, typed schema per endpoint, nested fields included."""
    recs = R.records_of(tables.pages(spark, folder), tables.endpoints(spark, folder))
    return schemas.infer_schemas(recs.select("api_id", J.json_text(F.col("record")).alias("value")))
