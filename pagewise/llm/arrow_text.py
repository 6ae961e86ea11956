"""Helpers for Arrow-batched text functions: bounded slices in, plain columns out."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Rows and UTF-8 bytes handled at once inside a task. A single longer text still forms a slice of its own.
SLICE_ROWS = 1024
SLICE_BYTES = 1 << 18
#: Bytes of rows that Spark hands to a Python worker at once. A single longer row still forms a batch of its own.
BATCH_BYTES = 4 << 20

#: Functions that empty the caches of other modules once a task ends.
AFTER_TASK: list[Callable[[], None]] = []

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece has at most SLICE_ROWS rows and about SLICE_BYTES of text."""
    sizes = np.nan_to_num(pc.binary_length(batch.column(text)).to_numpy(zero_copy_only=False).astype(float))
    start, size = 0, 0.0
    for i, n in enumerate(sizes.tolist()):
        if i > start and (i - start >= SLICE_ROWS or size + n > SLICE_BYTES):
            yield batch.slice(start, i - start)
            start, size = i, 0.0
        size += n
    if start < len(sizes):
        yield batch.slice(start)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a column as UTF-8 bytes; null counts as empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def release_memory() -> None:
    """Give back what a finished task held. Spark keeps the worker process, beside those of other tasks, for later ones."""
    for clear in AFTER_TASK:
        clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: StructType | str) -> DataFrame:
    """``df.mapInArrow(fn, schema)`` with batches of bounded size, however long the texts are.

    Spark takes the limit from the session, so it also holds for the session's other Arrow functions.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from fn(batches)
        finally:
            release_memory()

    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(run, schema)


def map_texts(docs: DataFrame, fn: Callable[[pa.RecordBatch], dict], schema: str, text: str = "text",
              keep: tuple[str, ...] = (), read: tuple[str, ...] = ()) -> DataFrame:
    """Apply ``fn`` to bounded slices of ``docs``; it returns a dict of new columns.

    The result has the columns of ``keep`` unchanged, then those of ``schema``. Only these, ``read`` and the text
    column are read, so other columns of ``docs`` may have any name.
    """
    slim = docs.select(*dict.fromkeys((*keep, *read, text)))
    made = StructType.fromDDL(schema)
    names = [*keep, *made.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                new = fn(part)
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in keep), *(new[n] for n in made.names)], names)

    return map_batches(slim, run, StructType([*(slim.schema[k] for k in keep), *made]))


def replace_texts(docs: DataFrame, fn: Callable[[list[str | None]], list[str | None]]) -> DataFrame:
    """``docs`` with rewritten texts, all other columns as they are; rows whose new text is null are dropped.

    A text that ``fn`` returns unchanged keeps its row as it is, null included. ``n_chars``, if there is such a
    column, follows a changed text.
    """
    names, schema = docs.columns, docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                old = part.column("text").to_pylist()
                new = fn(old)
                arrays = list(part.columns)
                arrays[names.index("text")] = pa.array(new, part.column("text").type)
                if "n_chars" in names:
                    at = names.index("n_chars")
                    arrays[at] = pa.array([n if a == b else len(b or "") for a, b, n in
                                           zip(old, new, part.column("n_chars").to_pylist())], arrays[at].type)
                keep = pa.array([a == b or b is not None for a, b in zip(old, new)], pa.bool_())
                yield pa.RecordBatch.from_arrays(arrays, names=names).filter(keep)

    return map_batches(docs, run, schema)
