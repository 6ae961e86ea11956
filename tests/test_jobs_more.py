"""Offsets, retry plans, casts, rules, renames, request building, pointers, links and health
against plain-Python restatements."""

from __future__ import annotations

import json
import re
import urllib.parse
from datetime import datetime, timezone

import pytest

from pagewise.plans import error_jobs, log_jobs, record_jobs, scan_jobs
from tests import brute
from tests.test_keyed import FOLDERS
from tests.test_record_jobs import field, iso_ok, is_int, number, same_text
from tests.test_scans import endpoint_map, records_of, start, text, winners


@pytest.mark.parametrize("folder", FOLDERS)
def test_assign_offsets_incrementing_and_fields(spark, data_dir, folder):
    path = data_dir / folder
    eps, tg = endpoint_map(path), brute.table(path, "fetch_targets").set_index("target_id")
    want = {}
    for (t, run), g in winners(path).groupby(["target_id", "run_id"]):
        api = g["api_id"].iloc[0]
        mode = eps.loc[api, "offset_mode"]
        s = start(tg.loc[t, "initial_offset"] if t in tg.index else None, eps.loc[api, "initial_offset"])
        count = int(s) if s is not None and re.fullmatch(r"[+-]?[0-9]+", s) else 0
        for r in g.sort_values("page_no").itertuples():
            for pos, rec in enumerate(records_of(r.doc, eps.loc[api, "data_pointer"])):
                count += 1
                if mode == "SIMPLE_INCREMENTING":
                    want[(t, run, r.page_no, pos)] = str(count)
                elif mode in ("CHAINING", "SNAPSHOT_PAGINATION"):
                    ptr = eps.loc[api, "offset_pointer"]
                    found, v = brute.pointer(rec, ptr) if ptr is not None else (False, None)
                    want[(t, run, r.page_no, pos)] = text(v) if found else None
    got = {(r.target_id, r.run_id, r.page_no, r.pos): r.offset for r in scan_jobs.assign_offsets(spark, str(path)).collect()
           if (r.target_id, r.run_id, r.page_no, r.pos) in want}
    assert {k: v for k, v in got.items()} == {k: v for k, v in want.items() if k in got}
    assert set(got) == set(want)
    assert all(same_text(got[k], want[k]) or got[k] == want[k] for k in want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_retry_plan(spark, data_dir, folder):
    from tests.test_more_jobs import IO_TYPES, retry_ranges
    path = data_dir / folder
    eps = endpoint_map(path)
    pages = brute.table(path, "api_pages").drop_duplicates("page_id")
    want = {}
    for (t, run, no), g in pages.groupby(["target_id", "run_id", "page_no"]):
        if g["status"].between(200, 299).any():
            continue
        last = g.sort_values(["fetched_at", "page_id"]).iloc[-1]
        st = None if last["status"] != last["status"] else int(last["status"])
        codes = eps.loc[last["api_id"], "retry_codes"]
        if st is not None and not 200 <= st <= 299:
            ok = st in (401, 408, 429, 502, 503, 504) or any(a <= st <= b for a, b in retry_ranges(codes))
        else:
            ok = last["error_type"] in IO_TYPES
        if ok and last["attempts"] < 6:
            want[(t, run, no)] = (last["request_url"], int(last["attempts"]), st)
    got = {(r.target_id, r.run_id, r.page_no): (r.request_url, r.attempts_so_far, r.status)
           for r in error_jobs.retry_plan(spark, str(path)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_cast_fields(spark, data_dir, folder):
    path = data_dir / folder

    def to_long(v):
        if isinstance(v, bool) or v is None:
            return None
        if isinstance(v, int):
            return v if -2**63 <= v < 2**63 else None
        if isinstance(v, float):
            return int(v)
        if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v.strip()):
            return int(v.strip())
        return None

    def to_ts(v):
        if isinstance(v, str):
            d = iso_ok(v)
            return d.astimezone(timezone.utc).replace(tzinfo=None) if d else None
        if is_int(v):
            return datetime.fromtimestamp(v / 1000, tz=timezone.utc).replace(tzinfo=None)
        return None

    want = {}
    for r in brute.records(path):
        if r["api_id"] not in ("products", "orders"):
            continue
        rec = r["record"] if isinstance(r["record"], dict) else {}
        bad = []
        idv = rec.get("id")
        i = to_long(idv)
        if idv is not None and i is None:
            bad.append("id")
        an, av = next(((f, rec[f]) for f in ("price", "total") if rec.get(f) is not None), (None, None))
        a = number(av)
        if av is not None and a is None:
            bad.append(an)
        sv = rec.get("inStock")
        b = None if sv is None else text(sv).lower() == "true"
        cn, cv = next(((f, rec[f]) for f in ("created_at", "updated_at") if rec.get(f) is not None), (None, None))
        c = to_ts(cv)
        if cv is not None and c is None:
            bad.append(cn)
        want[(r["page_id"], r["pos"])] = (i, a, b, c, sorted(bad))
    got = {(r.page_id, r.pos): (r.id, r.amount, r.in_stock, r.changed_at, list(r.violations))
           for r in record_jobs.cast_fields(spark, str(path)).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (g[0], g[2], g[4]) == (w[0], w[2], w[4]), (k, g, w)
        assert (g[1] is None and w[1] is None) or abs(g[1] - w[1]) < 1e-9, (k, g, w)
        assert g[3] == w[3] or (g[3] is not None and w[3] is not None and abs((g[3] - w[3]).total_seconds()) < 1e-3), (k, g, w)


@pytest.mark.parametrize("folder", FOLDERS)
def test_apply_rule_and_rename(spark, data_dir, folder):
    path = data_dir / folder
    want = {}
    for r in brute.records(path):
        rec = r["record"]
        k = (r["page_id"], r["pos"])
        obj = rec if isinstance(rec, dict) else {}
        if r["api_id"] == "orders":
            st = text(obj.get("status"))
            if st != "F":
                continue
            cust = obj.get("customer") if isinstance(obj.get("customer"), dict) else {}
            want[k] = {"order_id": obj.get("id"), "customer_id": cust.get("id"), "amount": number(obj.get("total")),
                       "priority": obj.get("priority"), "rule": "orders"}
        elif r["api_id"] == "users":
            if "email" not in obj:
                continue
            want[k] = {"user_id": obj.get("id"), "email": obj.get("email"), "rule": "users"}
        else:
            want[k] = rec
    got = {(r.page_id, r.pos): json.loads(r.out) for r in record_jobs.apply_rule(spark, str(path)).collect()}
    assert {k: brute.canon(v) for k, v in got.items()} == {k: brute.canon(v) for k, v in want.items()}
    ren = {"accountid": "id", "name": "account_name", "modifiedon": "modified_on"}
    want = {}
    for r in brute.records(path):
        if r["api_id"] != "accounts":
            continue
        rec = r["record"]
        if isinstance(rec, dict):
            out = {k: v for k, v in rec.items() if k not in ren and not (k in ren.values() and
                   any(s in rec for s, t in ren.items() if t == k))}
            out.update({ren[k]: v for k, v in rec.items() if k in ren})
            rec = out
        want[(r["page_id"], r["pos"])] = brute.canon(rec)
    got = {(r.page_id, r.pos): brute.canon(json.loads(r.out)) for r in record_jobs.rename_fields(spark, str(path)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_extract_pointers_and_odata_links(spark, data_dir, folder):
    path = data_dir / folder
    eps = endpoint_map(path)
    pages = brute.table(path, "api_pages").drop_duplicates("page_id")
    want, links = {}, {}
    for r in pages.itertuples():
        doc = brute.loads(r.body)
        if doc is None and r.body != "null":
            continue
        e = eps.loc[r.api_id]
        found, data = brute.pointer(doc, e["data_pointer"])
        nfound, nxt = brute.pointer(doc, e["next_page_pointer"]) if e["next_page_pointer"] is not None else (False, None)
        d = doc if isinstance(doc, dict) else {}
        want[r.page_id] = (brute.canon(data) if found and data is not None else None, found and data is None,
                           text(nxt) if nfound else None, text(d.get("@odata.nextLink")), text(d.get("@odata.deltaLink")))
        if e["offset_mode"] == "ODATA_PAGINATION":
            for f in ("@odata.nextLink", "@odata.deltaLink"):
                link = text(d.get(f))
                if link is None:
                    continue
                kind = "NEXTLINK" if re.search(r"[?&]\$skiptoken=", link) else (
                    "DELTALINK" if re.search(r"[?&]\$deltatoken=", link) else "UNKNOWN")
                tok = None
                if kind != "UNKNOWN":
                    m = re.search(r"[?&]\$" + ("skiptoken" if kind == "NEXTLINK" else "deltatoken") + r"=([^&#]*)", link)
                    tok = urllib.parse.unquote_plus(m.group(1))
                pq = link
                if re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://", link):
                    p = urllib.parse.urlsplit(link)
                    pq = p.path + (f"?{p.query}" if p.query else "")
                links[(r.page_id, f)] = (kind, pq, tok)
    got = {r.page_id: (brute.canon(json.loads(r.data)) if r.data is not None else None, r.data_is_null, r.next_page,
                       r.next_link, r.delta_link) for r in record_jobs.extract_pointers(spark, str(path)).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g[0] == w[0] and g[1] == w[1] and g[3:] == w[3:] and same_text(g[2], w[2]) or (g[2] is None and w[2] is None and g[:2] == w[:2] and g[3:] == w[3:]), (k, g, w)
    got_l = {(r.page_id, r.field): (r.kind, r.path_query, r.token) for r in scan_jobs.odata_links(spark, str(path)).collect()}
    assert got_l == links


@pytest.mark.parametrize("folder", FOLDERS)
def test_api_health_and_overall(spark, data_dir, folder):
    path = data_dir / folder
    as_of = datetime(2026, 12, 1, tzinfo=timezone.utc)
    from pyspark.sql import functions as F
    calls = log_jobs.categorized_calls(log_jobs.distinct_calls(spark, str(path))).where(F.col("ts") < F.lit("2026-12-01 00:00:00").cast("timestamp"))
    rows = [r.asDict() for r in calls.withColumn("ts_us", F.unix_micros("ts")).collect()]
    eps = brute.table(path, "api_endpoints")
    open_ = {e[0] for e in brute.episodes(rows, lambda c: not c["success"] and c["category"] in ("TRANSIENT", "RATE_LIMIT"), 5, 30_000_000)
             if e[2] is None}
    want, last_ok = {}, None
    for api in eps["api_id"]:
        mine = [c for c in rows if c["api_id"] == api]
        n, ok = len(mine), sum(c["success"] for c in mine)
        pct = 100.0 * ok / n if n else 0.0
        status = ("DOWN" if api in open_ else "UNKNOWN" if n == 0 else "UP" if pct >= 95 else "DEGRADED" if pct >= 85 else "DOWN")
        want[api] = (n, round(pct, 9), api in open_, status)
        for c in mine:
            if c["success"] and (last_ok is None or c["ts_us"] > last_ok):
                last_ok = c["ts_us"]
    got = {r.api_id: (r.requests, round(r.success_pct, 9), r.breaker_open, r.status) for r in log_jobs.api_health(spark, str(path)).collect()}
    assert got == want
    statuses = [w[3] for w in want.values()]
    unhealthy = statuses.count("DOWN")
    worst = "DOWN" if unhealthy else "DEGRADED" if "DEGRADED" in statuses else "UP" if "UP" in statuses else "UNKNOWN"
    age = None if last_ok is None else (int(as_of.timestamp() * 1_000_000) - last_ok) // 1_000_000
    fresh = "UNHEALTHY" if age is None else "HEALTHY" if age < 300 else "DEGRADED" if age < 600 else "UNHEALTHY"
    vote = "HEALTHY" if unhealthy == 0 else "DEGRADED" if unhealthy * 2 < len(statuses) else "UNHEALTHY"
    r = log_jobs.overall_health(spark, str(path)).first()
    assert (r.worst, r.freshness, r.vote, r.endpoints, r.unhealthy, r.last_success_age_s) == (
        worst, fresh, vote, len(statuses), unhealthy, age)
