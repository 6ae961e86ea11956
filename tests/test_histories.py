"""Child crawls, inferred schemas and record histories against plain restatements."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from pagewise.operators import schemas
from pagewise.plans import profile_jobs
from tests import brute

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def text_of(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def plain_schema(records: list[tuple[str, object]]) -> dict:
    values, lacking = defaultdict(list), set()

    def walk(api, path, value):
        values[api, path].append(value)
        if isinstance(value, dict):
            for k, v in value.items():
                walk(api, f"{path}/{k.replace('~', '~0').replace('/', '~1')}", v)
        elif isinstance(value, list):
            for v in value:
                walk(api, path + "/~[]", v)

    for api, record in records:
        walk(api, "", record)
    for (api, path), own in values.items():
        fields = {p for a, p in values if a == api and p.rpartition("/")[0] == path and p and not p.endswith("/~[]")}
        for v in own:
            if isinstance(v, dict):
                lacking |= {(api, p) for p in fields if p.rpartition("/")[2].replace("~1", "/").replace("~0", "~") not in v}
    types = {}
    for at, own in values.items():
        kinds = {type(v) for v in own if v is not None}
        if kinds and kinds <= {int, float}:
            types[at] = "bigint" if all(float(v).is_integer() and -2**63 <= v < 2**63 for v in own if v is not None) else "double"
        else:
            types[at] = {bool: "boolean", str: "string", dict: "object", list: "array"}[kinds.pop()] if len(kinds) == 1 else "string"
    inside_text = lambda a, p: any(types[a, "/".join(p.split("/")[:n])] == "string" for n in range(1, len(p.split("/"))))
    return {(a, p): (types[a, p], sum(v is not None for v in own), None in own or (a, p) in lacking)
            for (a, p), own in values.items() if not p or not inside_text(a, p)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_inferred_schemas(spark, data_dir, folder):
    want = plain_schema([(r["api_id"], r["record"]) for r in brute.records(data_dir / folder)])
    found = profile_jobs.infer_schemas(spark, str(data_dir / folder)).collect()
    assert {(r.api_id, r.path): (r.type, r.filled, r.nullable) for r in found} == want and len(found) == len(want)


def test_schemas_of_odd_records(spark, monkeypatch):
    made = [("a", r) for r in [
        {"id": 1, "x/y": {"~": 1.0, "b": None}, "list": [1, 2.5, None], "mixed": {"in": 1}, "line\nfeed": {"c": True}}, {"id": 2**63, "list": []},
        {"id": 3, "x/y": {"~": 7}, "mixed": "text", "": {"": [[1], [True]]}}, {}]] + [("b", 5), ("b", None), ("c", None), ("d", [{"e": 1}, {}])]
    df = spark.createDataFrame([(a, json.dumps(r)) for a, r in made], "api_id string, value string")
    monkeypatch.setattr(schemas, "HELD_PATHS", 2)
    found = {(r.api_id, r.path): (r.type, r.filled, r.nullable) for r in schemas.infer_schemas(df).collect()}
    assert found == plain_schema(made)
    assert found["a", "/mixed"] == ("string", 2, True) and ("a", "/mixed/in") not in found and found["a", "/x~1y/~0"] == ("bigint", 2, False)


def plain_history(pages: list[dict], endpoints: dict) -> dict:
    """``pages`` are winning pages with their parsed ``doc``."""
    runs = defaultdict(list)
    for p in pages:
        if endpoints[p["api_id"]]["offset_mode"] == "SNAPSHOT_PAGINATION":
            runs[p["target_id"], p["run_id"]].append(p)
    reads = defaultdict(list)
    for (target, run), own in sorted(runs.items()):
        totals = [p["doc"]["total_pages"] for p in own if isinstance(p["doc"], dict) and "total_pages" in p["doc"]]
        numbers = {p["page_no"] for p in own}
        if not {*range(1, (max(totals) if totals else max(numbers)) + 1)} <= numbers:
            continue
        state = {}
        for p in sorted(own, key=lambda p: p["page_no"]):
            data = brute.pointer(p["doc"], endpoints[p["api_id"]]["data_pointer"])[1]
            for r in data if isinstance(data, list) else [] if data is None else [data]:
                if isinstance(r, dict) and r.get("id") is not None:
                    state[text_of(r["id"])] = brute.canon(r)
        reads[target].append((run, min(p["fetched_at"] for p in own), state))
    want = {}
    for target, own in reads.items():
        for record_id in {i for _, _, state in own for i in state}:
            version, before = 0, None
            for k, (run, at, state) in enumerate(own):
                now = state.get(record_id)
                if now is not None and now != before:
                    version += 1
                    want[target, record_id, version] = [now, run, run, at, None, None]
                if now is not None:
                    nxt = own[k + 1] if k + 1 < len(own) else None
                    changed = nxt and nxt[2].get(record_id)
                    want[target, record_id, version][2] = run
                    want[target, record_id, version][4:] = [nxt and nxt[1], nxt and ("changed" if changed else "removed")]
                before = now
    return want
