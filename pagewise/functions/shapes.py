"""Record shape fingerprints: the sorted set of 'path:type' entries of a JSON record.

Paths are dotted from the record root; array elements take the path of their
array plus '[]' and their shapes are merged; types are object, array, string,
number, boolean and null. A record that is not an object has the shape ':type'.

Arbitrary nesting needs recursion, which Spark expressions cannot express, so
this is a small Arrow-batched pandas function over the record's JSON text.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F


def json_kind(v: object) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def _walk(v: object, path: str, out: set[str]) -> None:
    if isinstance(v, dict):
        for k, x in v.items():
            p = k if path == "" else f"{path}.{k}"
            out.add(f"{p}:{json_kind(x)}")
            _walk(x, p, out)
    elif isinstance(v, list):
        p = f"{path}[]"
        for x in v:
            out.add(f"{p}:{json_kind(x)}")
            _walk(x, p, out)


def shape_of(text: str | None) -> str | None:
    """Shape string of one JSON document (NULL for NULL or invalid JSON)."""
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    if not isinstance(v, dict):
        return f":{json_kind(v)}"
    out: set[str] = set()
    _walk(v, "", out)
    return ",".join(sorted(out))


def _shapes(texts: pd.Series) -> pd.Series:
    return texts.map(shape_of)


def record_shape(json_text: Column) -> Column:
    """Column of shape strings for a column of JSON texts."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return F.pandas_udf(_shapes, "string")(json_text)
