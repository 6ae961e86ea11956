"""Record-level jobs against plain-Python restatements over the explode rules."""

from __future__ import annotations

import json
import re

import pytest

from pagewise.plans import profile_jobs, record_jobs
from tests import brute

FOLDERS = ["sf0.01", "odd"]


def text(v):
    """Text form: strings as they are, other JSON values as JSON, None for null."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def same_text(a, b):
    """Text forms agree, comparing JSON numbers and containers by value."""
    if a == b:
        return True
    try:
        return brute.canon(json.loads(a)) == brute.canon(json.loads(b))
    except (TypeError, ValueError):
        return False


def field(rec, path):
    cur = rec
    for seg in path.split("."):
        m = re.fullmatch(r"([^\[\]]*)(?:\[(\d+)\])?", seg)
        if not isinstance(cur, dict) or m.group(1) not in cur:
            return False, None
        cur = cur[m.group(1)]
        if m.group(2) is not None:
            i = int(m.group(2))
            if not isinstance(cur, list) or i >= len(cur):
                return False, None
            cur = cur[i]
    return True, cur


def recs(path, apis=None):
    return [r for r in brute.records(path) if apis is None or r["api_id"] in apis]


@pytest.mark.parametrize("folder", FOLDERS)
def test_filter_equals_and_in(spark, data_dir, folder):
    path = data_dir / folder
    want_eq, want_in = {}, {}
    for r in recs(path, {"orders"}):
        ok, s = field(r["record"], "status")
        t = text(s) if ok else None
        if t is not None:
            want_eq[(r["page_id"], r["pos"])] = (t, "EQUALS" if t == "F" else "NOT_EQUALS")
        ok, p = field(r["record"], "priority")
        t = text(p) if ok else None
        if t is not None:
            want_in[(r["page_id"], r["pos"])] = "IN" if t in ("1-URGENT", "2-HIGH") else "NOT_IN"
    got_eq = {(r.page_id, r.pos): (r.status, r.op) for r in record_jobs.filter_equals(spark, str(path)).collect()}
    got_in = {(r.page_id, r.pos): r.op for r in record_jobs.filter_in(spark, str(path)).collect()}
    assert got_eq.keys() == want_eq.keys() and got_in == want_in
    assert all(got_eq[k][1] == want_eq[k][1] and same_text(got_eq[k][0], want_eq[k][0]) for k in want_eq)


@pytest.mark.parametrize("folder", FOLDERS)
def test_filter_exists(spark, data_dir, folder):
    path = data_dir / folder
    want = {}
    for r in recs(path, {"accounts", "contacts", "users"}):
        for f in ("fax", "email", "ssn"):
            rec = r["record"]
            has = isinstance(rec, dict) and f in rec
            want[(r["page_id"], r["pos"], f)] = (has, not has, has and rec[f] is not None)
    got = {(r.page_id, r.pos, r.field): (r.exists, r.not_exists, r.is_not_null)
           for r in record_jobs.filter_exists(spark, str(path)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_derive_strings_and_conditional(spark, data_dir, folder):
    path = data_dir / folder
    want = {}
    for r in recs(path, {"users", "employees", "staff"}):
        ok, v = field(r["record"], "name")
        t = text(v) if ok else None
        t = "" if t is None else t
        want[(r["page_id"], r["pos"])] = (t.upper(), t.lower(), len(t.encode("utf-16-le")) // 2)
    got = {(r.page_id, r.pos): (r.upper, r.lower, r.length) for r in record_jobs.derive_strings(spark, str(path)).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][2] == want[k][2] and same_text(got[k][0], want[k][0]) and same_text(got[k][1], want[k][1])
               for k in want if want[k][0].isascii())
    cond = {}
    for r in recs(path, {"users", "orders"}):
        ok, s = field(r["record"], "status")
        st = text(s) if ok else None
        ok, n = field(r["record"], "notes")
        nt = text(n) if ok else None
        truthy = ok and n is not None and nt != "" and (nt or "").lower() != "false"
        cond[(r["page_id"], r["pos"])] = ("final" if st == "F" else "open", "yes" if st != "O" else "no",
                                          "with_notes" if truthy else "no_notes")
    got = {(r.page_id, r.pos): (r.state, r.changed, r.has_notes)
           for r in record_jobs.derive_conditional(spark, str(path)).collect()}
    assert got == cond


@pytest.mark.parametrize("folder", FOLDERS)
def test_extract_paths(spark, data_dir, folder):
    path = data_dir / folder
    paths = ["customer.id", "customer.email", "items[0].product_id", "items[0].price", "items[1].quantity"]
    want = {}
    for r in recs(path, {"orders"}):
        want[(r["page_id"], r["pos"])] = tuple(text(field(r["record"], p)[1]) for p in paths)
    got = {(r.page_id, r.pos): tuple(r)[2:] for r in record_jobs.extract_paths(spark, str(path)).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert all(same_text(a, b) or (a is None and b is None) for a, b in zip(got[k], want[k])), k


def number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            return None
    return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_union_endpoints(spark, data_dir, folder):
    path = data_dir / folder
    want = {}
    for r in recs(path):
        rec = r["record"] if isinstance(r["record"], dict) else {}
        amount = next((number(rec.get(f)) for f in ("total", "price", "amount") if number(rec.get(f)) is not None), None)
        changed = next((text(rec.get(f)) for f in ("updated_at", "modifiedon", "created_at") if rec.get(f) is not None), None)
        want[(r["page_id"], r["pos"])] = (r["api_id"], text(rec.get("id")), text(rec.get("name")), amount, changed)
    got = {(r.page_id, r.pos): (r.api_id, r.id, r.name, r.amount, r.changed)
           for r in profile_jobs.union_endpoints(spark, str(path)).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g[0] == w[0] and same_text(g[1], w[1]) and g[2] == w[2] and g[4] == w[4], (k, g, w)
        assert (g[3] is None and w[3] is None) or abs(g[3] - w[3]) < 1e-9, (k, g, w)


@pytest.mark.parametrize("folder", FOLDERS)
def test_validate_fields(spark, data_dir, folder):
    path = data_dir / folder
    want = {}
    for r in recs(path, {"users"}):
        rec = r["record"] if isinstance(r["record"], dict) else {}
        email, ssn, name = (text(rec.get(f)) for f in ("email", "ssn", "name"))
        bad = []
        if email is None or not re.fullmatch(r"[^@ ]+@[^@ ]+", email):
            bad.append("email")
            email = None
        if ssn is not None and not re.fullmatch(r"[0-9]{3}-[0-9]{2}-[0-9]{4}", ssn):
            bad.append("ssn")
            ssn = "REDACTED"
        if name is not None and not 2 <= len(name) <= 40:
            bad.append("name")
            name = None
        want[(r["page_id"], r["pos"])] = (email, ssn, name, sorted(bad))
    got = {(r.page_id, r.pos): (r.email, r.ssn, r.name, list(r.violations))
           for r in record_jobs.validate_fields(spark, str(path)).collect()}
    assert got == want


def number_text(x):
    if x is None or x != x or x in (float("inf"), float("-inf")):
        return None
    if x == int(x) and abs(x) < 9e18:
        return str(int(x))
    r = repr(x)
    if "e" in r:
        from decimal import Decimal
        r = format(Decimal(r), "f")
    return r


@pytest.mark.parametrize("folder", FOLDERS)
def test_derive_math(spark, data_dir, folder):
    path = data_dir / folder
    want = {}
    for r in recs(path, {"orders"}):
        q = number(field(r["record"], "items[0].quantity")[1])
        p = number(field(r["record"], "items[0].price")[1])
        total = number_text(q * p) if q is not None and p is not None else None
        share = number_text(p / q) if q not in (None, 0) and p is not None else None
        want[(r["page_id"], r["pos"])] = (total, share)
    got = {(r.page_id, r.pos): (r.line_total, r.unit_share) for r in record_jobs.derive_math(spark, str(path)).collect()}
    assert got == want


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def iso_ok(v):
    from datetime import datetime
    if not isinstance(v, str):
        return None
    t = v.strip()
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?([Zz]|[+-]\d{2}(:?\d{2})?)", t):
        return None
    try:
        return datetime.fromisoformat(t.replace("z", "Z").replace("Z", "+00:00"))
    except ValueError:
        return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_enforce_schema(spark, data_dir, folder):
    path = data_dir / folder
    eps = brute.table(path, "api_endpoints").set_index("api_id")
    schema = record_jobs.ORDER_PRODUCT_SCHEMA
    want = {}
    for r in recs(path, {"orders", "products"}):
        rec = r["record"] if isinstance(r["record"], dict) else {}
        bad = []
        for f, t in schema.items():
            v = rec.get(f)
            if v is None:
                continue
            ok = {"bigint": is_int(v), "double": isinstance(v, (int, float)) and not isinstance(v, bool),
                  "string": isinstance(v, str), "boolean": isinstance(v, bool),
                  "timestamp": iso_ok(v) is not None}[t]
            if not ok:
                bad.append(f)
        fits = not bad
        want[(r["page_id"], r["pos"])] = (r["api_id"], fits, sorted(bad), fits or eps.loc[r["api_id"], "schema_enforce"] != "STRICT")
    got = {(r.page_id, r.pos): (r.api_id, r.fits, list(r.bad_fields), r.accepted)
           for r in record_jobs.enforce_schema(spark, str(path)).collect()}
    assert got == want


def value_or(rec, key, default=None):
    return rec.get(key) if rec.get(key) is not None else default


@pytest.mark.parametrize("folder", FOLDERS)
def test_map_fields_and_apply_rule(spark, data_dir, folder):
    path = data_dir / folder
    want = {}
    for r in recs(path, {"users"}):
        rec = r["record"] if isinstance(r["record"], dict) else {}
        want[(r["page_id"], r["pos"])] = brute.canon({
            "user": {"id": value_or(rec, "id"), "name": value_or(rec, "name")},
            "contact": {"email": value_or(rec, "email", "unknown")},
            "private": {"ssn": value_or(rec, "ssn")}, "notes": value_or(rec, "notes")})
    got = {(r.page_id, r.pos): brute.canon(json.loads(r.out)) for r in record_jobs.map_fields(spark, str(path)).collect()}
    assert got == want


@pytest.mark.parametrize("job", [record_jobs.filter_equals, record_jobs.filter_exists, record_jobs.enrich, record_jobs.extract_pointers])
def test_bodies_are_not_shuffled(spark, data_dir, job):
    plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any("body" in line or "doc#" in line for line in grouped)


def test_narrow_jobs_count_copied_pages_once(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    pages = spark.read.parquet(f"{source}/api_pages.parquet")
    pages.union(pages).write.parquet(f"{tmp_path}/api_pages.parquet")
    spark.read.parquet(f"{source}/api_endpoints.parquet").write.parquet(f"{tmp_path}/api_endpoints.parquet")
    for job in (record_jobs.filter_exists, record_jobs.route_rules, record_jobs.cast_fields, record_jobs.filter_chain):
        once, twice = (sorted(map(repr, job(spark, str(f)).collect())) for f in (source, tmp_path))
        assert once and once == twice
