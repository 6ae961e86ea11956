"""Per-page continuations and page limits against plain-Python restatements."""

from __future__ import annotations

import json
import math
import re
import urllib.parse

import pytest

from pagewise.plans import scan_jobs
from tests import brute

FOLDERS = ["sf0.01", "odd"]


def winners(path):
    pages = brute.table(path, "api_pages").drop_duplicates("page_id")
    pages = pages[pages["status"].between(200, 299)]
    pages = pages.assign(doc=pages["body"].map(brute.loads), ok=pages["body"].map(lambda b: brute.loads(b) is not None or b == "null"))
    pages = pages[pages["ok"]].sort_values(["fetched_at", "page_id"], ascending=False)
    return pages.drop_duplicates(["target_id", "run_id", "page_no"])


def endpoint_map(path):
    return brute.table(path, "api_endpoints").set_index("api_id")


def records_of(doc, ptr):
    found, data = brute.pointer(doc, ptr)
    if not found or data is None:
        return []
    return data if isinstance(data, list) else [data]


def text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def start(t_init, e_init):
    for v in (t_init, e_init):
        if v is not None and str(v).strip() != "":
            return str(v).strip()
    return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_scan_incrementing(spark, data_dir, folder):
    path = data_dir / folder
    eps, tg = endpoint_map(path), brute.table(path, "fetch_targets").set_index("target_id")
    pages = winners(path)
    want = {}
    for (t, run), g in pages.groupby(["target_id", "run_id"]):
        for r in g.sort_values("page_no").itertuples():
            if eps.loc[r.api_id, "offset_mode"] != "SIMPLE_INCREMENTING":
                continue
            s = start(tg.loc[t, "initial_offset"] if t in tg.index else None, eps.loc[r.api_id, "initial_offset"])
            base = int(s) if s is not None and re.fullmatch(r"[+-]?[0-9]+", s) else 0
            n = len(records_of(r.doc, eps.loc[r.api_id, "data_pointer"]))
            size = eps.loc[r.api_id, "page_size"] if eps.loc[r.api_id, "page_size"] == eps.loc[r.api_id, "page_size"] else 100
            before = sum(len(records_of(x.doc, eps.loc[x.api_id, "data_pointer"])) for x in g.itertuples()
                         if x.page_no <= r.page_no)
            want[(t, run, r.page_no)] = (n, base + before, n > 0 and n >= size)
    got = {(r.target_id, r.run_id, r.page_no): (r.records, r.next_offset, r.more)
           for r in scan_jobs.scan_incrementing(spark, str(path)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_scan_keyset(spark, data_dir, folder):
    path = data_dir / folder
    eps, tg = endpoint_map(path), brute.table(path, "fetch_targets").set_index("target_id")
    pages = winners(path)
    want = {}
    for (t, run), g in pages.groupby(["target_id", "run_id"]):
        api = g["api_id"].iloc[0]
        if eps.loc[api, "offset_mode"] != "CHAINING":
            continue
        cur = start(tg.loc[t, "initial_offset"] if t in tg.index else None, eps.loc[api, "initial_offset"])
        for r in g.sort_values("page_no").itertuples():
            recs = records_of(r.doc, eps.loc[api, "data_pointer"])
            out = cur
            if recs and isinstance(eps.loc[api, "offset_pointer"], str):
                found, v = brute.pointer(recs[-1], eps.loc[api, "offset_pointer"])
                v = text(v) if found else None
                if v is not None and v.strip() != "":
                    out = v.strip()
            want[(t, run, r.page_no)] = (cur, out, cur != out)
            cur = out
    got = {(r.target_id, r.run_id, r.page_no): (r.offset_in, r.offset_out, r.changed)
           for r in scan_jobs.scan_keyset(spark, str(path)).collect()}

    def parsed(v):
        # Object texts compare as parsed JSON: Variant prints object keys sorted.
        return brute.canon(json.loads(v)) if isinstance(v, str) and v[:1] in "{[" else v

    assert {k: (parsed(a), parsed(b), c) for k, (a, b, c) in got.items()} == {
        k: (parsed(a), parsed(b), c) for k, (a, b, c) in want.items()}


def link_next(headers):
    for name, values in (headers or {}).items():
        if name.lower() != "link":
            continue
        for value in values:
            for entry in re.findall(r"<[^>]*>[^<]*", value):
                url = entry[1:entry.index(">")]
                rels = [m.strip().strip('"').lower() for m in re.findall(r";\s*rel\s*=\s*(\"[^\"]*\"|[^;,]*)", entry)]
                if any("next" in r.split() for r in rels):
                    return url
    return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_scan_link_header(spark, data_dir, folder):
    path = data_dir / folder
    eps = endpoint_map(path)
    want = {}
    for r in winners(path).itertuples():
        if eps.loc[r.api_id, "pagination_type"] != "LINK_HEADER":
            continue
        hdrs = {k: list(v) for k, v in (r.response_headers or [])} if not isinstance(r.response_headers, dict) else {
            k: list(v) for k, v in r.response_headers.items()}
        nxt = link_next(hdrs)
        want[(r.target_id, r.run_id, r.page_no)] = (nxt, nxt is not None)
    got = {(r.target_id, r.run_id, r.page_no): (r.next_url, r.more)
           for r in scan_jobs.scan_link_header(spark, str(path)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_scan_odata(spark, data_dir, folder):
    path = data_dir / folder
    eps = endpoint_map(path)
    want = {}
    for r in winners(path).itertuples():
        if eps.loc[r.api_id, "offset_mode"] != "ODATA_PAGINATION":
            continue
        doc = r.doc if isinstance(r.doc, dict) else {}
        nl, dl = text(doc.get("@odata.nextLink")), text(doc.get("@odata.deltaLink"))
        if nl is not None and nl.strip():
            kind, link = "NEXTLINK", nl
        elif dl is not None and dl.strip():
            kind, link = "DELTALINK", dl
        else:
            kind, link = "UNKNOWN", None
        url = offset = None
        if link is not None:
            base = eps.loc[r.api_id, "base_url"]
            if re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://", link):
                url = link
            elif link.startswith("/"):
                p = urllib.parse.urlsplit(base)
                url = f"{p.scheme}://{p.netloc}{link}"
            else:
                url = urllib.parse.urljoin(r.request_url, link)
            if eps.loc[r.api_id, "odata_token_mode"] == "TOKEN_ONLY":
                m = re.search(r"[?&]\$skiptoken=([^&#]*)", url) or re.search(r"[?&]\$deltatoken=([^&#]*)", url)
                offset = urllib.parse.unquote_plus(m.group(1)) if m else None
            else:
                p = urllib.parse.urlsplit(url)
                offset = p.path + (f"?{p.query}" if p.query else "")
        want[(r.target_id, r.run_id, r.page_no)] = (kind, url, offset)
    got = {(r.target_id, r.run_id, r.page_no): (r.link_kind, r.next_url, r.offset)
           for r in scan_jobs.scan_odata(spark, str(path)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_limit_pages(spark, data_dir, folder):
    path = data_dir / folder
    eps = endpoint_map(path)
    want = {}
    for (t, run), g in winners(path).groupby(["target_id", "run_id"]):
        mp = eps.loc[g["api_id"].iloc[0], "max_pages"]
        limit = 1000 if mp != mp or mp is None else int(mp)
        nos = sorted(g["page_no"])
        kept = nos[:limit]
        want[(t, run)] = (len(kept), len(nos) - len(kept), max(kept) if kept else None)
    got = {(r.target_id, r.run_id): (r.kept, r.dropped, r.last_page_no) for r in scan_jobs.limit_pages(spark, str(path)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_continuations(spark, data_dir, folder):
    path = data_dir / folder
    eps = endpoint_map(path)
    pages = brute.table(path, "api_pages").drop_duplicates("page_id")
    pages = pages[pages["status"].between(200, 299)]
    want = {}
    for r in pages.itertuples():
        doc = brute.loads(r.body)
        if not isinstance(doc, dict):
            continue
        hdrs = {k: list(v) for k, v in r.response_headers.items()} if isinstance(r.response_headers, dict) else {
            k: list(v) for k, v in (r.response_headers or [])}
        cur = next((text(doc[f]) for f in scan_jobs.S.CURSOR_FIELDS if doc.get(f) is not None), None)
        more = next((doc[f] for f in scan_jobs.S.MORE_FIELDS if isinstance(doc.get(f), bool)), None)
        if more is None:
            arr = next((doc[f] for f in scan_jobs.S.ARRAY_FIELDS if isinstance(doc.get(f), list)), None)
            size = eps.loc[r.api_id, "page_size"]
            size = 100 if size != size or size is None else size
            more = len(arr) >= size if arr is not None else True
        total = next((doc[f] for f in scan_jobs.S.TOTAL_FIELDS
                      if isinstance(doc.get(f), (int, float)) and not isinstance(doc.get(f), bool)), None)
        want[r.page_id] = (link_next(hdrs), cur if cur else None, more,
                           None if total is None else int(math.trunc(total)))
    got = {r.page_id: (r.next_link, r.cursor, r.more, r.total)
           for r in scan_jobs.page_continuations(spark, str(path)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_pagination_complete(spark, data_dir, folder):
    path = data_dir / folder
    eps, tg = endpoint_map(path), brute.table(path, "fetch_targets").set_index("target_id")
    want = {}
    for (t, run), g in winners(path).groupby(["target_id", "run_id"]):
        api = g["api_id"].iloc[0]
        e = eps.loc[api]
        g = g.sort_values("page_no")
        last = g.iloc[-1]
        recs = records_of(last["doc"], e["data_pointer"])
        size = 100 if e["page_size"] != e["page_size"] else e["page_size"]
        if e["pagination_type"] == "LINK_HEADER":
            raw = last["response_headers"]
            hdrs = {k: list(v) for k, v in (raw.items() if isinstance(raw, dict) else (raw or []))}
            done = link_next(hdrs) is None
        elif e["offset_mode"] == "SIMPLE_INCREMENTING":
            done = not (len(recs) > 0 and len(recs) >= size)
        elif e["offset_mode"] == "CHAINING":
            cur = start(tg.loc[t, "initial_offset"] if t in tg.index else None, e["initial_offset"])
            changed = False
            for r in g.itertuples():
                rs = records_of(r.doc, e["data_pointer"])
                out = cur
                if rs:
                    found, v = brute.pointer(rs[-1], e["offset_pointer"])
                    v = text(v) if found else None
                    if v is not None and v.strip():
                        out = v.strip()
                changed = cur != out
                cur = out
            done = not changed
        elif e["offset_mode"] == "CURSOR_PAGINATION":
            found, v = brute.pointer(last["doc"], e["next_page_pointer"]) if e["next_page_pointer"] else (False, None)
            cur = text(v) if found and (isinstance(v, str) or (isinstance(v, (int, float)) and not isinstance(v, bool))) else None
            done = cur is None or cur.strip() == ""
        elif e["offset_mode"] == "ODATA_PAGINATION":
            d = last["doc"] if isinstance(last["doc"], dict) else {}
            nl = text(d.get("@odata.nextLink"))
            done = not (nl is not None and nl.strip())
        else:
            tps = [int(d["total_pages"]) for d in g["doc"] if isinstance(d, dict)
                   and isinstance(d.get("total_pages"), (int, float)) and not isinstance(d.get("total_pages"), bool)]
            nos = set(g["page_no"])
            n = max(tps) if tps else max(nos)
            done = n >= 1 and all(i in nos for i in range(1, n + 1))
        want[(t, run)] = done
    got = {(r.target_id, r.run_id): r.complete for r in scan_jobs.pagination_stats(spark, str(path)).collect()
           if (r.target_id, r.run_id) in want}
    assert got == want
