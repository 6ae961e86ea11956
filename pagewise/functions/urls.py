"""URL, query-string, Link-header and OData-link functions as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ABSOLUTE = r"^[A-Za-z][A-Za-z0-9+.-]*://"


def is_absolute(url: Column) -> Column:
    return url.rlike(_ABSOLUTE)


def origin(url: Column) -> Column:
    """Scheme and host (with port) of an absolute URL."""
    return F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)


def path_and_query(url: Column) -> Column:
    """Path and query of an absolute URL, still encoded; a relative link as given."""
    return F.when(is_absolute(url), F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^#]*)", 1)
                  ).otherwise(url)


def resolve(link: Column, base_url: Column, request_url: Column) -> Column:
    """Make a link absolute: '/x' takes the base URL's scheme and host; other relative
    links resolve against the request URL's directory (or replace its query)."""
    req_no_query = F.regexp_extract(request_url, r"^([^?#]*)", 1)
    req_dir = F.regexp_extract(req_no_query, r"^(.*/)", 1)
    return (F.when(link.isNull(), F.lit(None).cast("string"))
            .when(is_absolute(link), link)
            .when(link.startswith("//"), F.concat(F.regexp_extract(base_url, r"^([A-Za-z][A-Za-z0-9+.-]*:)", 1), link))
            .when(link.startswith("/"), F.concat(origin(base_url), link))
            .when(link.startswith("?"), F.concat(req_no_query, link))
            .otherwise(F.concat(req_dir, F.regexp_replace(link, r"^\./", ""))))


def query_param(url: Column, name: str) -> Column:
    """Raw (still encoded) value of a query parameter, up to the next '&'; NULL if absent."""
    pattern = r"[?&]" + name.replace("$", r"\$") + r"=([^&#]*)"
    return F.when(url.rlike(pattern), F.regexp_extract(url, pattern, 1))


def decode(text: Column) -> Column:
    """URL-decode ('+' as space); NULL when the escapes are malformed."""
    return F.try_url_decode(text)


def encode(text: Column) -> Column:
    return F.url_encode(text)


def odata_kind(link: Column) -> Column:
    """NEXTLINK with a $skiptoken, else DELTALINK with a $deltatoken, else UNKNOWN."""
    return (F.when(query_param(link, "$skiptoken").isNotNull(), "NEXTLINK")
            .when(query_param(link, "$deltatoken").isNotNull(), "DELTALINK")
            .otherwise("UNKNOWN"))


def odata_token(link: Column) -> Column:
    """Decoded $skiptoken (tried first) or $deltatoken; NULL when neither is present."""
    raw = F.coalesce(query_param(link, "$skiptoken"), query_param(link, "$deltatoken"))
    return decode(raw)


def link_header_values(headers: Column) -> Column:
    """All values of headers named Link (any case), in map order."""
    entries = F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == "link")
    return F.flatten(F.transform(entries, lambda e: F.coalesce(e["value"], F.array().cast("array<string>"))))


def next_link(headers: Column) -> Column:
    """URL of the first Link entry whose rel is 'next' (quoted or not, any case)."""
    joined = F.array_join(link_header_values(headers), ",")
    entries = F.regexp_extract_all(joined, F.lit(r"(<[^>]*>[^<]*)"), 1)
    nexts = F.filter(entries, lambda e: F.exists(
        F.regexp_extract_all(F.lower(e), F.lit(r";\s*rel\s*=\s*\"?([^\";,]*)\"?"), 1),
        lambda rel: F.array_contains(F.split(F.trim(rel), r"\s+"), "next")))
    first = F.get(nexts, 0)
    return F.regexp_extract(first, r"^<([^>]*)>", 1)


def parse_query(url: Column) -> Column:
    """Query of a URL as map<string,string>: split on '&', each part at its first '=',
    names and values URL-decoded, empty parts dropped, a repeated name keeps its last value."""
    q = F.when(F.instr(url, "?") > 0, F.substring_index(F.regexp_replace(url, r"^[^?]*\?", ""), "#", 1))
    parts = F.filter(F.split(F.coalesce(q, F.lit("")), "&"), lambda p: p != "")
    def _dec(x: Column) -> Column:
        return F.coalesce(decode(x), x)

    pairs = F.transform(parts, lambda p: F.struct(
        _dec(F.regexp_extract(p, r"^([^=]*)", 1)).alias("key"),
        _dec(F.when(F.instr(p, "=") > 0, F.regexp_extract(p, r"^[^=]*=(.*)$", 1))
             .otherwise(F.lit(""))).alias("value")))
    # keep the last occurrence of each name: reverse, then keep the first per name
    rev = F.reverse(pairs)
    idx = F.transform(rev, lambda e, i: F.struct(e["key"].alias("key"), e["value"].alias("value"), i.alias("i")))
    firsts = F.filter(idx, lambda e: F.array_position(F.transform(rev, lambda x: x["key"]), e["key"]) == e["i"] + 1)
    return F.map_from_entries(F.transform(firsts, lambda e: F.struct(e["key"], e["value"])))


def build_query(params: Column) -> Column:
    """name=value pairs sorted by name, each URL-encoded, joined by '&'."""
    entries = F.array_sort(F.map_entries(params))
    return F.array_join(F.transform(entries, lambda e: F.concat(encode(e["key"]), F.lit("="),
                                                                encode(e["value"]))), "&")


def set_params(url: Column, params: dict[str, Column]) -> Column:
    """``url`` with query parameters set at the end, in place of any of the same name; a null value leaves all as it is."""
    for name, value in params.items():
        query = F.regexp_extract(url, r"^[^?]*\?(.*)$", 1)
        label = lambda p: F.coalesce(decode(F.substring_index(p, "=", 1)), F.substring_index(p, "=", 1))
        kept = F.filter(F.split(query, "&"), lambda p: (p != "") & (label(p) != name))
        text = F.replace(encode(value.cast("string")), F.lit("+"), F.lit("%20"))
        new = F.array_join(F.concat(kept, F.array(F.concat(F.lit(f"{name}="), text))), "&")
        url = F.when(value.isNull(), url).otherwise(F.concat(F.regexp_extract(url, r"^([^?]*)", 1), F.lit("?"), new))
    return url


def strip_query(url: Column) -> Column:
    return F.regexp_extract(url, r"^([^?#]*)", 1)


def request_key_url(url: Column) -> Column:
    """URL normalised for matching: scheme and host lower-cased, path exact, query
    parameters sorted by name then value, as written."""
    m = F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)
    rest = F.substring(url, F.length(m) + 1, 1 << 30)
    path = F.regexp_extract(rest, r"^([^?#]*)", 1)
    q = F.regexp_extract(rest, r"^[^?#]*\?([^#]*)", 1)
    parts = F.filter(F.split(q, "&"), lambda p: p != "")
    pairs = F.transform(parts, lambda p: F.struct(
        F.regexp_extract(p, r"^([^=]*)", 1).alias("k"), F.regexp_extract(p, r"^[^=]*(=.*)?$", 1).alias("v")))
    sorted_q = F.array_join(F.transform(F.array_sort(pairs), lambda e: F.concat(e["k"], e["v"])), "&")
    return F.concat(F.lower(m), path, F.when(F.size(parts) > 0, F.concat(F.lit("?"), sorted_q)).otherwise(F.lit("")))
