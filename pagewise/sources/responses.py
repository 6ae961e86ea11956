"""Saved responses from Parquet, JSON lines or one file per body, in the landed-page schema.

JSON lines are read with the landed schema given up front (no inference scan).
For one file per body, each file ``<page_id>.<ext>`` holds one body as UTF-8
text and a metadata table holds the other columns; files are read whole
(``wholetext``), so no body is cut whatever its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.functions import json as J

LANDED_SCHEMA = (
    "page_id bigint, run_id bigint, target_id string, api_id string, page_no bigint, request_url string, "
    "method string, request_headers map<string,string>, request_body string, status int, "
    "response_headers map<string,array<string>>, body string, fetched_at timestamp, duration_ms bigint, "
    "attempts int, error_type string, error_message string")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMA).json(path)


def read_body_files(spark: SparkSession, bodies_dir: str, metadata: DataFrame) -> DataFrame:
    """Join whole body files (named by page_id) to their metadata rows; rows without a file keep a NULL body."""
    files = (spark.read.option("wholetext", True).text(bodies_dir)
             .select(F.regexp_extract(F.input_file_name(), r"([0-9]+)\.[^/.]*$", 1).cast("bigint").alias("page_id"),
                     F.col("value").alias("body")))
    return metadata.drop("body").join(files, "page_id", "left")


def write_json_lines(pages: DataFrame, path: str) -> None:
    pages.write.mode("errorifexists").json(path)


def profile(pages: DataFrame) -> DataFrame:
    """Every stored row with body length (characters) and whether the body is valid JSON."""
    body = F.col("body")
    return pages.select("page_id", "target_id", "api_id", "run_id", "page_no", "status", "fetched_at",
                        F.char_length(body).cast("bigint").alias("body_chars"),
                        F.when(body.isNotNull(), J.parse_body(body).isNotNull()).alias("valid_json"))
