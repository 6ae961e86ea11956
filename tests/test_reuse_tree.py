"""Conditional reuse, refresh plans and the endpoint tree against plain-Python restatements."""

from __future__ import annotations

import re
from datetime import datetime, timezone

import pytest

from pagewise.plans import cache_jobs
from tests import brute
from tests.test_keyed import FOLDERS
from tests.test_record_jobs import iso_ok


def key_url(url):
    m = re.match(r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", url)
    origin = m.group(1) if m else ""
    rest = url[len(origin):]
    path, _, q = rest.partition("?")
    q = q.split("#")[0]
    parts = [p for p in q.split("&") if p != ""]
    pairs = sorted((p.split("=", 1)[0], p[len(p.split("=", 1)[0]):]) for p in parts)
    return origin.lower() + path.split("#")[0] + ("?" + "&".join(k + v for k, v in pairs) if parts else "")


def hdr(h, name, multi):
    items = h.items() if isinstance(h, dict) else (h or [])
    for k, v in items:
        if k.lower() == name.lower():
            vals = list(v) if multi else [v]
            if vals:
                return vals[0]
    return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_unchanged_and_refresh(spark, data_dir, folder):
    path = data_dir / folder
    req = brute.table(path, "planned_requests")
    pages = brute.table(path, "api_pages").drop_duplicates("page_id")
    good = pages[pages["status"].between(200, 299)]
    saved = [(f"{p.api_id} {str(p.method).upper()} {key_url(p.request_url)}", p.page_id, p.fetched_at,
              hdr(p.response_headers, "ETag", True), hdr(p.response_headers, "Last-Modified", True))
             for p in good.itertuples()]
    want = set()
    for r in req.itertuples():
        k = f"{r.api_id} {str(r.method).upper()} {key_url(r.url)}"
        inm, ims = hdr(r.headers, "If-None-Match", False), hdr(r.headers, "If-Modified-Since", False)
        for sk, pid, _, etag, lm in saved:
            if sk != k:
                continue
            if inm is not None and etag is not None and inm == etag:
                want.add((r.request_id, pid, "etag"))
            elif ims is not None and lm is not None and iso_ok(lm) and iso_ok(ims) and iso_ok(lm) <= iso_ok(ims):
                want.add((r.request_id, pid, "not_modified"))
    got = {tuple(x) for x in cache_jobs.unchanged_responses(spark, str(path)).collect()}
    assert got == want
    fresh = {r.request_id: r.page_id for r in cache_jobs.skip_fresh(spark, str(path)).collect()}
    want_plan = {}
    for r in req.itertuples():
        if r.request_id not in fresh:
            continue
        if fresh[r.request_id] is not None:
            want_plan[r.request_id] = ("reuse", fresh[r.request_id], None, None)
            continue
        k = f"{r.api_id} {str(r.method).upper()} {key_url(r.url)}"
        cands = [s for s in saved if s[0] == k and s[2] <= r.planned_at and (s[3] is not None or s[4] is not None)]
        if cands:
            best = max(cands, key=lambda s: (s[2], s[1]))
            want_plan[r.request_id] = ("conditional", best[1], best[3], best[4])
        else:
            want_plan[r.request_id] = ("send", None, None, None)
    got_plan = {r.request_id: (r.action, r.page_id, r.if_none_match, r.if_modified_since)
                for r in cache_jobs.refresh_plan(spark, str(path)).collect()}
    assert got_plan == want_plan
