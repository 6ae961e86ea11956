"""Chains, marks, snapshot reads, page plans, retries and redaction against plain-Python restatements."""

from __future__ import annotations

import json
import math
import re

import pytest

from pagewise.plans import error_jobs, scan_jobs, snapshot_jobs
from tests import brute
from tests.test_scans import endpoint_map, records_of, text, winners

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_new_since_mark(spark, data_dir, folder):
    path = data_dir / folder
    eps = endpoint_map(path)
    snap = set(eps.index[eps["offset_mode"] == "SNAPSHOT_PAGINATION"])
    cm = brute.table(path, "offset_commits").drop_duplicates("commit_id")
    stored = {}
    for t, g in cm.groupby("target_id"):
        vals = [c.strip() for c in g["cursor"] if c is not None and c.strip() != ""]
        if not vals:
            continue
        if all(re.fullmatch(r"[+-]?[0-9]+", v) for v in vals):
            stored[t] = max(vals, key=int)
        else:
            stored[t] = max(vals)
    want = {}
    for r in brute.records(path):
        if r["api_id"] not in snap:
            continue
        ptr = eps.loc[r["api_id"], "offset_pointer"]
        mark = None
        if ptr is not None:
            found, v = brute.pointer(r["record"], ptr)
            mark = text(v).strip() if found and v is not None else None
        sm = stored.get(r["target_id"])
        keep = mark is None or mark == "" or sm is None or sm == ""
        if not keep:
            if re.fullmatch(r"[+-]?[0-9]+", mark) and re.fullmatch(r"[+-]?[0-9]+", sm):
                keep = int(mark) > int(sm)
            else:
                keep = mark > sm
        if keep:
            want[(r["page_id"], r["pos"])] = (r["target_id"], mark, sm)
    got = {(r.page_id, r.pos): (r.target_id, r.mark, r.stored_mark) for r in snapshot_jobs.new_since_mark(spark, str(path)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_scan_snapshot_and_page_plans(spark, data_dir, folder):
    path = data_dir / folder
    eps = endpoint_map(path)
    w = winners(path)
    want = {}
    for (t, run), g in w.groupby(["target_id", "run_id"]):
        api = g["api_id"].iloc[0]
        if eps.loc[api, "offset_mode"] != "SNAPSHOT_PAGINATION":
            continue
        tps = [int(d["total_pages"]) for d in g["doc"] if isinstance(d, dict)
               and isinstance(d.get("total_pages"), (int, float)) and not isinstance(d.get("total_pages"), bool)]
        tp = max(tps) if tps else None
        nos = set(g["page_no"])
        n = tp if tp is not None else max(nos)
        recs = [x for d in g["doc"] for x in records_of(d, eps.loc[api, "data_pointer"])]
        ptr = eps.loc[api, "offset_pointer"]
        marks = [text(v) for v in (brute.pointer(x, ptr)[1] for x in recs) if v is not None] if ptr else []
        want[(t, run)] = (len(nos), tp, len(recs), n >= 1 and all(i in nos for i in range(1, n + 1)),
                          max(marks) if marks else None)
    got = {(r.target_id, r.run_id): (r.pages, r.total_pages, r.records, r.complete, r.max_mark)
           for r in scan_jobs.scan_snapshot(spark, str(path)).collect()}
    assert got == want
    plans = {}
    for r in w.itertuples():
        if eps.loc[r.api_id, "pagination_type"] != "OFFSET_LIMIT" or r.page_no != 1 or not isinstance(r.doc, dict):
            continue
        total = next((r.doc[f] for f in scan_jobs.S.TOTAL_FIELDS
                      if isinstance(r.doc.get(f), (int, float)) and not isinstance(r.doc.get(f), bool)), None)
        if total is None:
            continue
        size = eps.loc[r.api_id, "page_size"]
        size = 100 if size != size else int(size)
        for k in range(max(1, math.ceil(int(total) / size))):
            plans[(r.target_id, r.run_id, k)] = (k * size, size)
    got = {(r.target_id, r.run_id, r.page_index): (r.offset, r.limit) for r in scan_jobs.scan_offset_limit(spark, str(path)).collect()}
    assert got == plans


def retry_ranges(codes):
    spec = codes if codes is not None and codes.strip() != "" else "400-"
    out = []
    for part in spec.split(","):
        p = part.strip()
        if re.fullmatch(r"[0-9]+-[0-9]+", p):
            a, b = p.split("-")
            out.append((int(a), int(b)))
        elif re.fullmatch(r"[0-9]+-", p):
            out.append((int(p[:-1]), 10**9))
        elif re.fullmatch(r"[0-9]+", p):
            out.append((int(p), int(p)))
    return out


IO_TYPES = {"java.io.IOException", "java.net.SocketTimeoutException", "java.net.ConnectException",
            "java.net.UnknownHostException", "javax.net.ssl.SSLHandshakeException",
            "com.fasterxml.jackson.core.JsonParseException"}


@pytest.mark.parametrize("folder", FOLDERS)
def test_select_retryable(spark, data_dir, folder):
    path = data_dir / folder
    eps = endpoint_map(path)
    calls = brute.table(path, "call_log").drop_duplicates("request_id")
    want = set()
    for c in calls[~calls["success"]].itertuples():
        st = None if c.status != c.status else int(c.status)
        codes = eps.loc[c.api_id, "retry_codes"] if c.api_id in eps.index else None
        if st is not None and not 200 <= st <= 299:
            ok = st in (401, 408, 429, 502, 503, 504) or any(a <= st <= b for a, b in retry_ranges(codes))
        else:
            ok = c.error_type in IO_TYPES
        if ok:
            want.add(c.request_id)
    got = {r.request_id for r in error_jobs.select_retryable(spark, str(path)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_redact_log(spark, data_dir, folder):
    path = data_dir / folder
    req = brute.table(path, "planned_requests")
    words = ("authorization", "token", "key", "secret", "password", "credential")

    def mask(v):
        if v is None or len(v) <= 8:
            return "***"
        return v[:4] + "*" * min(len(v) - 8, 10) + v[-4:]

    want = {}
    for r in req.itertuples():
        hdrs = dict(r.headers) if not isinstance(r.headers, dict) else r.headers
        masked = {k: (mask(v) if any(w in k.lower() for w in words) else v) for k, v in hdrs.items()}
        body = r.body
        if body is not None and len(body) > 10_000:
            body = body[:10_000] + f"\n... [TRUNCATED - Original size: {len(body)} characters]"
        want[r.request_id] = (masked, body)
    got = {r.request_id: (r.headers, r.body) for r in error_jobs.redact_log(spark, str(path)).collect()}
    assert got == want
