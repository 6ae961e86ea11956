"""One merged schema per endpoint from all its records, as counts per JSON path that add up over tasks.

Each task walks its records once and passes on one row per endpoint and path with a count for each kind of value. Sums of
these rows are all that is needed to name a path's type, so records are never gathered.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("nothing", "truth", "text", "object", "list", "whole", "number")
#: Paths a task counts before it passes them on.
HELD_PATHS = 100_000
LONG = 1 << 63


def kind(value: object) -> int:
    """Place in KINDS. 1.0 is whole; numbers beyond 64 bits are not."""
    if value is None:
        return 0
    if isinstance(value, bool):
        return 1
    if isinstance(value, (int, float)):
        return 5 if -LONG <= value < LONG and value == int(value) else 6
    return 2 if isinstance(value, str) else 3 if isinstance(value, dict) else 4


def count_kinds(value: object, api_id: str, counts: dict[tuple[str, str], list[int]]) -> None:
    """Add a record and all that is in it to ``counts`` by (api_id, path); without recursion, however deep it is."""
    open_ = [("", value)]
    while open_:
        path, value = open_.pop()
        found = counts.get((api_id, path))
        if found is None:
            found = counts[api_id, path] = [0] * len(KINDS)
        found[kind(value)] += 1
        if isinstance(value, dict):
            open_ += [(f"{path}/{k.replace('~', '~0').replace('/', '~1')}", v) for k, v in value.items()]
        elif isinstance(value, list):
            open_ += [(f"{path}/~[]", v) for v in value]


def infer_schemas(records: DataFrame) -> DataFrame:
    """api_id, path, type, filled and nullable for every path in ``records`` (api_id, value: JSON text).

    A path is '' for the record, then '/' and the key for each field, with '~' and '/' in keys as '~0' and '~1'; all elements of
    an array are at '/~[]'. Values of one kind have its type; whole numbers are bigint, mixed numbers double. Mixed kinds, and
    paths that are always null, are strings, and what lies below them is left out. filled counts values that are not null. A path
    is nullable if one of its values is, or if an object above it lacks the field.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    columns = ["api_id", "path", *KINDS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], list[int]] = {}
        out = lambda: pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*((*k, *n) for k, n in counts.items()))], columns)
        for batch in batches:
            for api_id, value in zip(batch.column("api_id").to_pylist(), batch.column("value").to_pylist()):
                count_kinds(json.loads(value), api_id, counts)
                if len(counts) >= HELD_PATHS:
                    yield out()
                    counts.clear()
        if counts:
            yield out()

    partial = records.select("api_id", "value").where("value is not null").mapInArrow(
        run, "api_id string, path string, " + ", ".join(f"{k} bigint" for k in KINDS))
    paths = partial.groupBy("api_id", "path").agg(*(F.sum(k).alias(k) for k in KINDS))
    filled = sum((F.col(k) for k in KINDS[1:]), F.lit(0))
    only = lambda *kinds: (filled > 0) & (filled == sum((F.col(k) for k in kinds), F.lit(0)))
    named = (F.when(only("truth"), "boolean").when(only("object"), "object").when(only("list"), "array")
             .when(only("whole"), "bigint").when(only("whole", "number"), "double").otherwise("string"))
    steps = F.split("path", "/")
    above = F.when(F.col("path") != "", F.array_join(F.slice(steps, 1, F.size(steps) - 1), "/"))
    typed = paths.select("api_id", "path", named.alias("type"), filled.alias("filled"), "nothing", "object", above.alias("above"))
    holders = typed.where("object > 0").select("api_id", F.col("path").alias("above"), F.col("object").alias("holders"))
    inside = F.transform(F.sequence(F.lit(1), F.size(steps) - 1), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    below = (typed.where("path <> ''").select("api_id", "path", F.explode(inside).alias("above"))
             .join(typed.where("type = 'string'").select("api_id", F.col("path").alias("above")), ["api_id", "above"], "left_semi"))
    lacking = ~F.col("path").endswith("/~[]") & (F.col("filled") + F.col("nothing") < F.col("holders"))
    return (typed.join(below.select("api_id", "path").distinct(), ["api_id", "path"], "left_anti").join(holders, ["api_id", "above"], "left")
            .select("api_id", "path", "type", "filled", ((F.col("nothing") > 0) | F.coalesce(lacking, F.lit(False))).alias("nullable")))
