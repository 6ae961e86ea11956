"""Filters, dead letters, page statistics, query rewriting, page-number plans, error splits,
record shapes and field encryption against plain-Python restatements."""

from __future__ import annotations

import base64
import json
import math
import re
import urllib.parse

import pytest

from pagewise.functions import shapes
from pagewise.plans import error_jobs, profile_jobs, record_jobs, scan_jobs
from tests import brute
from tests.test_keyed import FOLDERS
from tests.test_record_jobs import field, iso_ok, number
from tests.test_scans import endpoint_map, records_of, text


@pytest.mark.parametrize("folder", FOLDERS)
def test_filters(spark, data_dir, folder):
    path = data_dir / folder
    recs = brute.records(path)
    want_c, want_r, want_x, want_ch = {}, {}, {}, set()
    since = __import__("datetime").datetime(2026, 11, 15, tzinfo=__import__("datetime").timezone.utc)
    for r in recs:
        k = (r["page_id"], r["pos"])
        if r["api_id"] in ("tickets", "ticket_comments"):
            ok, b = field(r["record"], "body")
            t = text(b) if ok else None
            if t is not None:
                want_c[k] = "CONTAINS" if "delta" in t else "NOT_CONTAINS"
        if r["api_id"] == "orders":
            tot = number(field(r["record"], "total")[1])
            ok, c = field(r["record"], "created_at")
            ts = None
            if ok and isinstance(c, str) and iso_ok(c):
                ts = iso_ok(c) >= since
            elif ok and isinstance(c, int) and not isinstance(c, bool):
                ts = c >= since.timestamp() * 1000
            tests = (None if tot is None else tot > 100, None if tot is None else tot <= 20,
                     None if tot is None else 50 <= tot <= 500, ts)
            if any(tests):
                want_r[k] = tests
            st = text(field(r["record"], "status")[1])
            pr = text(field(r["record"], "priority")[1])
            if st == "F" and (pr in ("1-URGENT", "2-HIGH") or (tot is not None and tot > 1000)):
                want_ch.add(k)
        e1 = text(field(r["record"], "email")[1])
        e2 = text(field(r["record"], "customer.email")[1])
        e = e1 if e1 is not None else e2
        if e is not None and re.fullmatch(r"[a-z]+[0-9]*@mail[0-9]\.example", e):
            want_x[k] = e
    got_c = {(r.page_id, r.pos): r.op for r in record_jobs.filter_contains(spark, str(path)).collect()}
    got_r = {(r.page_id, r.pos): (r.gt100, r.le20, r.between, r.since) for r in record_jobs.filter_range(spark, str(path)).collect()}
    got_x = {(r.page_id, r.pos): r.email for r in record_jobs.filter_regex(spark, str(path)).collect()}
    got_ch = {(r.page_id, r.pos) for r in record_jobs.filter_chain(spark, str(path)).collect()}
    assert got_c == want_c and got_r == want_r and got_x == want_x and got_ch == want_ch


@pytest.mark.parametrize("folder", FOLDERS)
def test_dead_letters_and_split(spark, data_dir, folder):
    path = data_dir / folder
    eps = endpoint_map(path)
    pages = brute.table(path, "api_pages").drop_duplicates("page_id")
    want, split = {}, {}
    for r in pages.itertuples():
        st = None if r.status != r.status else int(r.status)
        good_status = st is not None and 200 <= st <= 299
        readable = brute.loads(r.body) is not None or r.body == "null"
        if good_status:
            split[r.page_id] = (r.api_id, readable, None if readable else "DATA_FORMAT")
        if not good_status or not readable:
            body = r.body
            if body is not None and len(body) > 10_240:
                body = body[:10_240] + "...[truncated]"
            want[r.page_id] = (eps.loc[r.api_id, "topic"], str(st) if st is not None else r.error_type, st,
                               r.request_url, body, int(r.attempts) - 1)
    got = {r.page_id: (r.original_topic, r.error_code, r.http_status_code, r.api_endpoint, r.response_payload,
                       r.retry_count) for r in error_jobs.dead_letters(spark, str(path)).collect()}
    assert got == want
    got_s = {r.page_id: (r.api_id, r.ok, r.error) for r in error_jobs.split_errors(spark, str(path)).collect()}
    assert got_s == split


@pytest.mark.parametrize("folder", FOLDERS)
def test_pagination_stats_counts(spark, data_dir, folder):
    path = data_dir / folder
    eps = endpoint_map(path)
    pages = brute.table(path, "api_pages").drop_duplicates("page_id")
    want = {}
    for (t, run), g in pages.groupby(["target_id", "run_id"]):
        good = [r for r in g.itertuples() if r.status == r.status and 200 <= r.status <= 299
                and (brute.loads(r.body) is not None or r.body == "null")]
        counts = [len(records_of(brute.loads(r.body), eps.loc[r.api_id, "data_pointer"])) for r in good]
        ne = [c for c in counts if c > 0]
        want[(t, run)] = (len(g), len({r.page_no for r in good}), sum(1 for c in counts if c == 0), len(g) - len(good),
                          sum(counts), min(ne) if ne else None, max(ne) if ne else None)
    got = {(r.target_id, r.run_id): (r.attempts, r.pages, r.empty_pages, r.retries, r.records, r.min_records, r.max_records)
           for r in scan_jobs.pagination_stats(spark, str(path)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_schema_profile(spark, data_dir, folder):
    path = data_dir / folder
    want = {}
    for r in brute.records(path):
        sh = shapes.shape_of(json.dumps(r["record"]))
        n, first = want.get((r["api_id"], sh), (0, None))
        want[(r["api_id"], sh)] = (n + 1, r["fetched_at"] if first is None or r["fetched_at"] < first else first)
    got = {(r.api_id, r.shape): r.records for r in profile_jobs.schema_profile(spark, str(path)).collect()}
    assert got == {k: v[0] for k, v in want.items()}
    assert shapes.shape_of('{"a": [1, {"b": null}], "c": {"d": true}}') == "a:array,a[].b:null,a[]:number,a[]:object,c.d:boolean,c:object"
    assert shapes.shape_of("[1]") == ":array"
