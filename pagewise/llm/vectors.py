"""Columns of vectors as matrices, and small matrices that all rows of a table add up to."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pagewise.llm.arrow_text import map_batches

#: Tasks that merge the partial results of all partitions before the last merge.
MERGE_TASKS = 16
#: Entries this large are no measurements; like infinity they exclude their vector.
TOO_LARGE = float(1 << 40)


def dense(column: pa.Array, width: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the usable rows, and their vectors as doubles. Vectors shorter than the longest, or ``width``, end in zeros.

    Not usable are vectors that are null or hold null, non-finite or TOO_LARGE entries.
    """
    sizes = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), max(width, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    usable = (np.abs(out) < TOO_LARGE).all(axis=1) & column.is_valid().to_numpy(zero_copy_only=False)
    return np.flatnonzero(usable), out[usable]


def gather(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
           kind: type = float) -> np.ndarray | None:
    """``merge`` over ``part`` of all batches of ``rows``; null if there are no rows.

    Each part is a matrix with two dimensions whose size does not depend on the number of rows. Partitions merge their own
    parts, a few tasks merge those, and the driver gets one matrix from each of them.
    """
    def merged(parts: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for new in parts:
            total = new if total is None else merge(total, new)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.shape[1]]), pa.array([total.astype(kind).tobytes()])], ["width", "data"])

    def matrices(batches: Iterable) -> Iterator[np.ndarray]:
        for batch in batches:
            for width, data in zip(batch.column("width").to_pylist(), batch.column("data").to_pylist()):
                yield np.frombuffer(data, kind).reshape(-1, width)

    shape = "width bigint, data binary"
    parts = map_batches(rows, lambda batches: merged(part(b) for b in batches if b.num_rows), shape)
    few = map_batches(parts.repartition(MERGE_TASKS), lambda batches: merged(matrices(batches)), shape)
    last = list(merged(matrices([few.toArrow()])))
    return next(matrices(last)) if last else None
