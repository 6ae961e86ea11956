"""Snapshot differences against a plain-Python restatement of complete reads."""

from __future__ import annotations

import json

import pytest

from pagewise.plans import snapshot_jobs
from tests import brute


def complete_reads(path):
    eps = brute.table(path, "api_endpoints")
    snap = set(eps.loc[eps["offset_mode"] == "SNAPSHOT_PAGINATION", "api_id"])
    pages = brute.table(path, "api_pages").drop_duplicates("page_id")
    pages = pages[pages["status"].between(200, 299) & pages["api_id"].isin(snap)]
    pages = pages.assign(doc=pages["body"].map(brute.loads))
    pages = pages[pages["doc"].notna() | (pages["body"] == "null")]
    pages = pages.sort_values(["fetched_at", "page_id"], ascending=False).drop_duplicates(["target_id", "run_id", "page_no"])
    runs = {}
    for r in pages.itertuples():
        run = runs.setdefault((r.target_id, r.run_id), {"nos": set(), "tp": None})
        run["nos"].add(r.page_no)
        tp = r.doc.get("total_pages") if isinstance(r.doc, dict) else None
        if isinstance(tp, (int, float)) and not isinstance(tp, bool):
            run["tp"] = max(run["tp"] or int(tp), int(tp))
    complete = {k for k, v in runs.items()
                if (n := (v["tp"] if v["tp"] is not None else max(v["nos"]))) >= 1
                and all(i in v["nos"] for i in range(1, n + 1))}
    keyed = {}
    for rec in brute.records(path, winners=True):
        k = (rec["target_id"], rec["run_id"])
        if k not in complete or not isinstance(rec["record"], dict) or rec["record"].get("id") is None:
            continue
        rid = rec["record"]["id"]
        rid = rid if isinstance(rid, str) else json.dumps(rid)
        slot = keyed.setdefault(k, {})
        if rid not in slot or (rec["page_no"], rec["pos"]) > slot[rid][0]:
            slot[rid] = ((rec["page_no"], rec["pos"]), rec["record"])
    return complete, keyed


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_diff_snapshots_matches_python(spark, data_dir, folder):
    path = data_dir / folder
    complete, keyed = complete_reads(path)
    by_target = {}
    for t, run in complete:
        by_target.setdefault(t, []).append(run)
    want = set()
    for t, rs in by_target.items():
        if len(rs) < 2:
            continue
        new, old = sorted(rs)[-1], sorted(rs)[-2]
        a, b = keyed.get((t, new), {}), keyed.get((t, old), {})
        for rid in set(a) | set(b):
            if rid not in b:
                want.add((t, rid, "added", old, new))
            elif rid not in a:
                want.add((t, rid, "removed", old, new))
            elif brute.canon(a[rid][1]) != brute.canon(b[rid][1]):
                want.add((t, rid, "modified", old, new))
    got = {tuple(r) for r in snapshot_jobs.diff_snapshots(spark, str(path)).collect()}
    assert got == want
