"""Approximate nearest neighbours by largest inner product, with one vantage-point tree for each shard of the vectors.

Rows are dealt to shards of about equal size by a hash of their id. Queries are packed into blocks. Each block meets each
shard's tree once, and the best results of all shards are merged for each query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, FloatType

from pagewise.llm.arrow_text import map_batches
from pagewise.llm.components import stored
from pagewise.llm.vantage_trees import VantageTree
from pagewise.llm.vectors import dense, gather

#: Vectors in a shard, and queries in a block.
SHARD_ROWS = 10_000
BLOCK_ROWS = 5_000
#: Blocks that one task compares with its shard.
TASK_BLOCKS = 16
#: How much earlier than in an exact search branches are left out. On evenly spread vectors, the hardest case, 2 finds over
#: 98 % whatever their lengths; 4 is enough if all lengths are equal.
FACTOR = 2.0


def usable_rows(batch: pa.RecordBatch, width: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and vectors of a batch (id, vector) without null ids and vectors that are unusable or zero."""
    rows, values = dense(batch.column(1), width)
    good = values.any(axis=1) & batch.column(0).is_valid().to_numpy(zero_copy_only=False)[rows]
    return rows[good], values[good]


def measure(vectors: DataFrame) -> tuple[int, float, int]:
    """Number of usable rows, length of the longest vector, and largest number of entries."""
    def part(batch: pa.RecordBatch) -> np.ndarray:
        values = usable_rows(batch)[1]
        return np.array([[len(values), np.sqrt((values * values).sum(axis=1)).max(initial=0), values.shape[1]]])

    total = gather(vectors, part, lambda a, b: np.array([[a[0, 0] + b[0, 0], *np.maximum(a, b)[0, 1:]]]))
    return (0, 0.0, 0) if total is None else (int(total[0, 0]), float(total[0, 1]), int(total[0, 2]))


def packed(vectors: DataFrame, parts: int, width: int, pack: Callable[[np.ndarray, np.ndarray], dict], schema: str) -> DataFrame:
    """part (a number below ``parts``) and what ``pack`` makes of the ids and vectors of each part.

    Of rows with the same id, the one with the smallest usable vector counts.
    """
    identity, column = vectors.columns
    kind = np.float32 if vectors.schema[column].dataType == ArrayType(FloatType()) else np.float64
    rows = vectors.withColumn("part", F.pmod(F.xxhash64(identity), F.lit(parts)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        now = None

        def out() -> Iterator[pa.RecordBatch]:
            ids, values = (np.concatenate(x) for x in zip(*held))
            ids, first = np.unique(ids, return_index=True)
            if len(ids):
                made = {"part": now} | pack(ids, values[first])
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in made.values()], list(made))

        for batch in batches:
            at, values = usable_rows(batch, width)
            ids, parts_of = batch.column(0).take(pa.array(at)).to_numpy(), batch.column(2).take(pa.array(at)).to_numpy()
            for part in np.unique(parts_of).tolist():
                if held and part != now:
                    yield from out()
                    held = []
                now = part
                held.append((ids[parts_of == part], values[parts_of == part].astype(kind)))
        if held:
            yield from out()

    return map_batches(rows.repartition(parts, "part").sortWithinPartitions("part", identity, column), run, f"part bigint, {schema}")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 20, factor: float = FACTOR, identity: str = "vec_id",
                    column: str = "embedding", shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: for each query the ``count`` vectors found with the largest inner product.

    Ties go to the smaller id. A vector with the query's own id is no result. ``factor`` of 1 makes the search exact, larger
    ones leave out more branches. Null ids, and vectors that are null, zero or hold null or non-finite entries, take no part;
    shorter vectors end in zeros. Of rows with the same id one counts. Ids are whole numbers. Other columns are not read.
    """
    slim = vectors.select(F.col(identity).cast("bigint").alias("id"), F.col(column).alias("vector"))
    asked = queries.select(F.col(identity).cast("bigint").alias("id"), F.col(column).alias("vector"))
    rows, reach, width = measure(slim)
    asked_rows, _, asked_width = measure(asked)
    width = max(width, asked_width)
    shards, blocks = max(1, -(-rows // shard_rows)), max(1, -(-asked_rows // block_rows))
    turns = -(-blocks // TASK_BLOCKS)

    def tree(ids: np.ndarray, values: np.ndarray) -> dict:
        made = VantageTree.build(ids, values, reach)
        return {"ids": made.ids.tobytes(), "vectors": made.vectors.tobytes(), "radii": made.radii.tobytes(), "kind": values.dtype.str}

    trees = stored(packed(slim, shards, width, tree, "ids binary, vectors binary, radii binary, kind string"), "trees")
    packs = packed(asked, blocks, width, lambda ids, values: {"asked": ids.tobytes(), "values": values.astype(float).tobytes()},
                   "asked binary, values binary")
    turn = F.pmod("part", F.lit(turns))
    met = (packs.select("asked", "values", turn.alias("turn"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("part"))
           .join(trees.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1)))), ["part", "turn"]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch.column(name)[row].as_py()
                shape = lambda data, kind: np.frombuffer(data, kind).reshape(-1, width)
                made = VantageTree(np.frombuffer(get("ids"), np.int64), shape(get("vectors"), get("kind")), np.frombuffer(get("radii")), reach)
                own = np.frombuffer(get("asked"), np.int64)
                found, scores = made.search(own, shape(get("values"), float), count, factor)
                full = np.isfinite(scores)
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(own, full.sum(axis=1))), pa.array(found[full]), pa.array(scores[full])],
                                                 ["query_id", "vec_id", "score"])

    best = map_batches(met.select("ids", "vectors", "radii", "kind", "asked", "values"), search, "query_id bigint, vec_id bigint, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
