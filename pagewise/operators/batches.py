"""User callbacks over chunks of landed page bodies.

A caller's function runs on every body inside the tasks (``mapInArrow``), so the
work is spread over the pages' partitions. Bodies are whole unless the caller asks
for chunks of at most ``chunk_chars`` characters, for functions that read a stream. The callback gets the chunk's UTF-8
bytes and returns ``(data, count, error)``; an exception it raises is caught and
reported as an error row, so one bad chunk never stops the job.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTPUT_SCHEMA = ("page_id long, chunk_no int, chunk_chars long, data string, count long, error boolean, "
                 "error_message string")
Callback = Callable[[bytes], tuple[str | None, int, bool]]


def count_records(chunk: bytes) -> tuple[str | None, int, bool]:
    """Default callback: parse the chunk as JSON and count the records of its first array.

    A body cut into several chunks does not parse chunk by chunk; such chunks
    report an error and no count, as a streaming parser would see them.
    """
    try:
        doc = json.loads(chunk.decode("utf-8"))
    except (ValueError, UnicodeDecodeError) as err:
        return None, 0, bool(err)
    if isinstance(doc, list):
        return "array", len(doc), False
    if isinstance(doc, dict):
        for key, value in doc.items():
            if isinstance(value, list):
                return key, len(value), False
        return "object", 1, False
    return "scalar", 1, False


def process_batches(pages: DataFrame, callback: Callback = count_records,
                    chunk_chars: int | None = None) -> DataFrame:
    """One row per (page, chunk): the callback's data, record count and error flag."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    schema = pa.schema([("page_id", pa.int64()), ("chunk_no", pa.int32()), ("chunk_chars", pa.int64()),
                        ("data", pa.string()), ("count", pa.int64()), ("error", pa.bool_()),
                        ("error_message", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bodies = batch.column("page_id").to_pylist(), batch.column("body").to_pylist()
            out = []
            for pid, body in zip(ids, bodies):
                if body is None:
                    continue
                size = chunk_chars or max(len(body), 1)
                for no, start in enumerate(range(0, max(len(body), 1), size)):
                    piece = body[start:start + size]
                    try:
                        data, count, error = callback(piece.encode("utf-8"))
                        msg = None
                    except Exception as err:  # a failing callback becomes an error row
                        data, count, error, msg = None, 0, True, f"{type(err).__name__}: {err}"
                    out.append({"page_id": pid, "chunk_no": no, "chunk_chars": len(piece), "data": data,
                                "count": int(count), "error": bool(error), "error_message": msg})
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    return pages.select("page_id", "body").where(F.col("body").isNotNull()).mapInArrow(run, OUTPUT_SCHEMA)
