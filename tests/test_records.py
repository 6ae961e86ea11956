"""Record extraction, the flagship summary and page continuations against plain-Python oracles."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from pagewise.plans import record_jobs, scan_jobs
from tests import brute

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_explode_records_matches_python(spark, data_dir, folder):
    path = data_dir / folder
    got = {(r.page_id, r.pos): brute.canon(json.loads(r.record))
           for r in record_jobs.explode_records(spark, str(path)).collect()}
    want = {(r["page_id"], r["pos"]): brute.canon(r["record"]) for r in brute.records(path)}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_scan_cursor_matches_python(spark, data_dir, folder):
    path = data_dir / folder
    eps = brute.table(path, "api_endpoints").set_index("api_id")
    pages = brute.table(path, "api_pages").drop_duplicates("page_id")
    pages = pages[pages["status"].between(200, 299)]
    pages = pages.assign(doc=pages["body"].map(brute.loads))
    pages = pages[pages["doc"].notna()].sort_values(["fetched_at", "page_id"], ascending=False)
    pages = pages.drop_duplicates(["target_id", "run_id", "page_no"])
    want = {}
    for r in pages.itertuples():
        if r.api_id not in eps.index or eps.loc[r.api_id, "offset_mode"] != "CURSOR_PAGINATION":
            continue
        found, v = brute.pointer(r.doc, eps.loc[r.api_id, "next_page_pointer"])
        text = None
        if found and isinstance(v, str):
            text = v
        elif found and isinstance(v, (int, float)) and not isinstance(v, bool):
            text = json.dumps(v)
        want[(r.target_id, r.run_id, r.page_no)] = (text, text is not None and text.strip() != "")
    got = {(r.target_id, r.run_id, r.page_no): (r.next_cursor, r.more)
           for r in scan_jobs.scan_cursor(spark, str(path)).collect()}
    assert got == want


def test_pointer_edge_cases(spark):
    from pyspark.sql import functions as F
    from pagewise.functions import json as J
    # Keys holding '/', '~', '.', digits only; a JSON null; an array index.
    doc = '{"a/b": 1, "c~d": 2, "e.f": 3, "7": "seven", "n": null, "arr": [10, {"x": "y"}]}'
    df = spark.createDataFrame([(doc,)], "body string").select(J.parse_body(F.col("body")).alias("v"))
    cases = {"/a~1b": "1", "c~0d": "2", "/e.f": "3", "/7": "seven", "/arr/1/x": "y", "/arr/0": "10",
             "/missing": None, "/arr/5": None}
    row = df.select(*[J.text(J.at_pointer(F.col("v"), F.lit(p))).alias(f"c{i}") for i, p in enumerate(cases)]).first()
    assert list(row) == list(cases.values())
    nulls = df.select(J.is_json_null(J.at_pointer(F.col("v"), F.lit("/n"))).alias("n"),
                      J.at_pointer(F.col("v"), F.lit("/none")).isNull().alias("miss")).first()
    assert nulls.n is True and nulls.miss is True
