"""Plain-Python restatements of job rules, used as brute-force oracles on small tables."""

from __future__ import annotations

import json
import math
from pathlib import Path

import pandas as pd


def table(folder: Path, name: str) -> pd.DataFrame:
    return pd.read_parquet(folder / f"{name}.parquet")


def loads(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def pointer(doc, ptr):
    if ptr is None or ptr == "":
        return True, doc
    cur = doc
    for seg in (ptr[1:] if ptr.startswith("/") else ptr).split("/"):
        seg = seg.replace("~1", "/").replace("~0", "~")
        if isinstance(cur, dict) and seg in cur:
            cur = cur[seg]
        elif isinstance(cur, list) and seg.isdigit() and int(seg) < len(cur):
            cur = cur[int(seg)]
        else:
            return False, None
    return True, cur


def canon(value) -> str:
    """JSON with sorted keys and every number as a float, so equal parsed values compare equal."""
    def fix(v):
        if isinstance(v, bool) or v is None or isinstance(v, str):
            return v
        if isinstance(v, (int, float)):
            return float(v)
        if isinstance(v, list):
            return [fix(x) for x in v]
        return {k: fix(x) for k, x in v.items()}
    return json.dumps(fix(value), sort_keys=True)


def records(folder: Path, winners: bool = False) -> list[dict]:
    """Records by the explode rules (all distinct 2xx pages) or the load rules (winning pages)."""
    pages = table(folder, "api_pages").drop_duplicates("page_id")
    eps = table(folder, "api_endpoints").set_index("api_id")
    pages = pages[pages["status"].between(200, 299)]
    pages = pages.assign(doc=pages["body"].map(loads), ok=pages["body"].map(lambda b: loads(b) is not None or b == "null"))
    pages = pages[pages["ok"]]
    if winners:
        pages = (pages.sort_values(["fetched_at", "page_id"], ascending=False)
                 .drop_duplicates(["target_id", "run_id", "page_no"]))
    out = []
    for r in pages.itertuples():
        ptr = eps.loc[r.api_id, "data_pointer"] if r.api_id in eps.index else None
        found, data = pointer(r.doc, ptr)
        if not found or data is None:
            continue
        items = data if isinstance(data, list) else [data]
        for pos, rec in enumerate(items):
            out.append({"page_id": r.page_id, "target_id": r.target_id, "api_id": r.api_id, "run_id": r.run_id,
                        "page_no": r.page_no, "pos": pos, "record": rec, "fetched_at": r.fetched_at,
                        "request_url": r.request_url})
    return out


def token_bucket(events: list[dict]) -> dict[int, tuple[bool, int]]:
    out, state = {}, {}
    for e in sorted(events, key=lambda e: (e["user_key"], e["ts_us"], e["event_id"])):
        tokens, clock = state.get(e["user_key"], (e["capacity"], e["ts_us"]))
        add = math.floor((e["ts_us"] - clock) * e["refill_per_s"] / 1_000_000)
        if add > 0:
            tokens, clock = min(e["capacity"], tokens + add), e["ts_us"]
        ok = tokens > 0
        if ok:
            tokens -= 1
            if e["status"] == 429:
                tokens = max(0, tokens - 5)
        state[e["user_key"]] = (tokens, clock)
        out[e["event_id"]] = (ok, tokens)
    return out


def leaky_bucket(events: list[dict]) -> dict[int, tuple[bool, int]]:
    out, state = {}, {}
    for e in sorted(events, key=lambda e: (e["user_key"], e["ts_us"], e["event_id"])):
        level, clock = state.get(e["user_key"], (0, e["ts_us"]))
        drain = math.floor((e["ts_us"] - clock) * e["refill_per_s"] / 1_000_000)
        if drain > 0:
            level, clock = max(0, level - drain), e["ts_us"]
        ok = level < e["capacity"]
        if ok:
            level += 1
        state[e["user_key"]] = (level, clock)
        out[e["event_id"]] = (ok, level)
    return out


def sliding_window(events: list[dict]) -> dict[int, bool]:
    out, allowed = {}, {}
    for e in sorted(events, key=lambda e: (e["user_key"], e["ts_us"], e["event_id"])):
        w = e["ts_us"] // (e["window_s"] * 1_000_000)
        used = allowed.get((e["user_key"], w), 0) + allowed.get((e["user_key"], w - 1), 0)
        ok = used < e["max_events"]
        if ok:
            allowed[(e["user_key"], w)] = allowed.get((e["user_key"], w), 0) + 1
        out[e["event_id"]] = ok
    return out


def episodes(calls: list[dict], counted, threshold: int, recovery_us: int) -> list[tuple]:
    out = []
    by_api: dict[str, list[dict]] = {}
    for c in calls:
        by_api.setdefault(c["api_id"], []).append(c)
    for api, rows in by_api.items():
        count, is_open, start, last, fails = 0, False, None, None, 0
        for c in sorted(rows, key=lambda c: (c["ts_us"], c["request_id"])):
            if not is_open:
                if counted(c):
                    count += 1
                    if count >= threshold:
                        is_open, start, last, fails = True, c["ts_us"], c["ts_us"], 1
            elif counted(c):
                fails, last = fails + 1, c["ts_us"]
            elif c["success"] and c["ts_us"] - last > recovery_us:
                out.append((api, start, c["ts_us"], fails))
                count, is_open, fails = 0, False, 0
        if is_open:
            out.append((api, start, None, fails))
    return out


def quiet(alerts: list[dict], gap_us: int) -> list[tuple]:
    last, out = {}, []
    for a in sorted(alerts, key=lambda a: (a["api_id"], a["alert_type"], a["ts_us"], a["request_id"])):
        k = (a["api_id"], a["alert_type"])
        if k not in last or a["ts_us"] - last[k] >= gap_us:
            last[k] = a["ts_us"]
            out.append((a["request_id"], a["alert_type"]))
    return out
