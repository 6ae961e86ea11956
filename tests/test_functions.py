"""Column functions on small made-up rows, including odd values."""

from __future__ import annotations

from pyspark.sql import functions as F

from pagewise.functions import derive as D
from pagewise.functions import json as J
from pagewise.functions import urls as U
from pagewise.operators import transform as T


def one(spark, col, data="{}"):
    return spark.createDataFrame([(data,)], "x string").select(col.alias("v")).first().v


def test_query_params_round_trip(spark):
    url = F.lit("https://H.example/p?b=2&a=%20x&&b=3&flag&c=")
    params = one(spark, U.parse_query(url))
    assert params == {"b": "3", "a": " x", "flag": "", "c": ""}
    assert one(spark, U.build_query(F.create_map(F.lit("b"), F.lit("x y"), F.lit("a"), F.lit("1")))) == "a=1&b=x+y"


def test_request_key_normalises_host_and_parameter_order(spark):
    a = one(spark, U.request_key_url(F.lit("HTTPS://Api.Example/v1/x?b=2&a=1")))
    b = one(spark, U.request_key_url(F.lit("https://api.example/v1/x?a=1&b=2")))
    c = one(spark, U.request_key_url(F.lit("https://api.example/v1/x/?a=1&b=2")))
    assert a == b != c


def test_link_header_picks_rel_next(spark):
    hdr = F.create_map(F.lit("link"), F.array(F.lit('<https://a/p?page=1>; rel="prev", <https://a/p?page=3>; REL=next')))
    assert one(spark, U.next_link(hdr)) == "https://a/p?page=3"
    none = F.create_map(F.lit("Link"), F.array(F.lit('<https://a/p?page=1>; rel="prev"')))
    assert one(spark, U.next_link(none)) is None


def test_odata_token_decoding(spark):
    link = F.lit("https://x/y?$deltatoken=919042%2108%2f22%2f2017%2008%3a10%3a44")
    assert one(spark, U.odata_token(link)) == "919042!08/22/2017 08:10:44"
    assert one(spark, U.odata_kind(link)) == "DELTALINK"
    assert one(spark, U.path_and_query(link)) == "/y?$deltatoken=919042%2108%2f22%2f2017%2008%3a10%3a44"


def test_number_text(spark):
    for value, text in [(6.0, "6"), (0.1 * 3, "0.30000000000000004"), (2.5, "2.5"), (-4.0, "-4"),
                        (1.234e-4, "0.0001234")]:
        assert one(spark, D.number_text(F.lit(value))) == text
    assert one(spark, D.number_text(D.divide(F.lit(1.0), F.lit(0.0)))) is None


def test_utf16_length_counts_astral_characters_twice(spark):
    assert one(spark, D.length_text(J.parse_body(F.lit('"a\U0001F600"')))) == 3
    assert one(spark, D.length_text(F.lit(None).cast("variant"))) == 0


def test_rename_and_cast_rules(spark):
    rec = J.parse_body(F.lit('{"accountid": "a1", "id": "old", "name": "N", "x": 1}'))
    out = one(spark, J.json_text(T.rename_fields(rec, {"accountid": "id", "name": "account_name", "gone": "g"})))
    assert out == '{"account_name":"N","id":"a1","x":1}'
    vals = J.parse_body(F.lit('{"a": 12.9, "b": " -7 ", "c": "1.5", "d": "TRUE", "e": "yes", "f": true}'))
    assert one(spark, T.to_long(J.field(vals, "a"))) == 12
    assert one(spark, T.to_long(J.field(vals, "b"))) == -7
    assert one(spark, T.to_long(J.field(vals, "c"))) is None
    assert one(spark, T.to_boolean(J.field(vals, "d"))) is True
    assert one(spark, T.to_boolean(J.field(vals, "e"))) is False
    assert one(spark, T.to_boolean(J.field(vals, "f"))) is True
    assert one(spark, T.to_boolean(J.field(vals, "zz"))) is None


def test_repeated_json_key_keeps_last_value(spark):
    assert one(spark, J.text(J.field(J.parse_body(F.lit('{"a": 1, "a": 2}')), "a"))) == "2"
    assert one(spark, J.parse_body(F.lit('{"a": [1, 2'))) is None
