"""Saved responses read from Parquet, JSON lines or one file per body give the same rows."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from pagewise.sources import responses as RS
from tests.compare import rows_of_spark


def test_formats_agree(spark, data_dir, scratch):
    src = str(data_dir / "sf0.1" / "api_pages.parquet")
    parquet = RS.read_parquet(spark, src)
    RS.write_json_lines(parquet, f"{scratch}/jsonl")
    bodies = Path(scratch) / "bodies"
    bodies.mkdir()
    for r in parquet.select("page_id", "body").where(F.col("body").isNotNull()).dropDuplicates(["page_id"]).collect():
        (bodies / f"{r.page_id}.txt").write_text(r.body, encoding="utf-8")
    from_json = RS.read_json_lines(spark, f"{scratch}/jsonl")
    from_files = RS.read_body_files(spark, str(bodies), parquet)
    want = rows_of_spark(RS.profile(parquet))
    assert rows_of_spark(RS.profile(from_json)) == want
    assert rows_of_spark(RS.profile(from_files)) == want
    assert RS.profile(parquet).where(F.col("body_chars") > 1_048_576).count() > 0
