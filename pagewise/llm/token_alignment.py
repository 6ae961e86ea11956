"""Align the tokens of two tokenizers by the bytes they cover, and count in how many documents each pair of ids meets.

The ends of both lists of tokens are merged in independent pieces of equal work. Documents are handled in lots. Of each lot
the distinct pairs alone are counted over the corpus; the totals go back to the lot, where each document adds up its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from pagewise.llm.arrow_text import map_batches, slices
from pagewise.llm.components import stored
from pagewise.llm.merge_path import Overlaps, overlaps
from pagewise.llm.paired_tokens import BROKEN, TokenPair, token_pair

#: Links between tokens in a lot. A longer document is a lot of its own.
LOT_LINKS = 8_000_000
DIGITS = 10
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def planes(numbers: np.ndarray) -> bytes:
    """Small numbers as bytes of equal weight side by side, which compress well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def group_texts(a: np.ndarray, b: np.ndarray, groups: Overlaps, docs: np.ndarray) -> list[memoryview]:
    """The groups of each document as text: ids parted by commas, A from B by a bar, groups by semicolons.

    ``docs`` has the number of groups of each document.
    """
    ends_a, ends_b = groups.group_a, groups.group_b
    sizes_a, sizes_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
    ids, marks = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[np.arange(len(a)) + np.repeat(ends_b - sizes_b, sizes_a)] = a
    ids[np.arange(len(b)) + np.repeat(ends_a, sizes_b)] = b
    marks[ends_a + ends_b - sizes_b - 1], marks[ends_a + ends_b - 1] = ord("|"), ord(";")
    places = max(1, len(str(ids.max(initial=0))))
    powers = 10 ** np.arange(places - 1, -1, -1)
    text = np.empty((len(ids), places + 1), np.uint8)
    for k, power in enumerate(powers):
        text[:, k] = np.where((ids >= power) | (power == 1), ids // power % 10 + ord("0"), 0)
    text[:, -1] = marks
    lengths = np.concatenate([[0], np.cumsum((text > 0).sum(axis=1))])
    flat = memoryview(text[text > 0].tobytes())
    tokens = np.concatenate([[0], (ends_a + ends_b)])[np.concatenate([[0], np.cumsum(docs)])]
    cuts = lengths[tokens]
    return [flat[low:max(low, high - 1)] for low, high in zip(cuts, cuts[1:])]


def align(texts: list[str | None], pair: TokenPair) -> tuple[dict[str, np.ndarray], list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Counts and group digests of each text; then text number, pair of ids (as one number) and frequency of its distinct links."""
    coded = [pair.encode(t) for t in texts]
    ids, owners = [], []
    for side in range(2):
        ids.append(np.frombuffer(b"".join([c[side] for c in coded]), np.int32))
        owners.append(np.repeat(np.arange(len(texts)), [len(c[side]) // 4 for c in coded]))
    broken = np.unique(np.concatenate([o[i == BROKEN] for i, o in zip(ids, owners)]))
    if len(broken):
        keep = [~np.isin(o, broken) for o in owners]
        ids, owners = [i[k] for i, k in zip(ids, keep)], [o[k] for o, k in zip(owners, keep)]
    a, b = ids
    found = overlaps(np.cumsum(pair.a.sizes[a]), np.cumsum(pair.b.sizes[b]))
    count = lambda owner: np.bincount(owner, minlength=len(texts))
    of_link = owners[0][found.a]
    counts = dict(zip(COUNTS, (count(owners[0]), count(owners[1]), count(owners[0][found.group_a - 1]), count(of_link))))
    digests = [sha256(t).hexdigest() if len(t) else "" for t in group_texts(a, b, found, counts["n_groups"])]
    width = len(pair.a.sizes) * len(pair.b.sizes)
    links, times = np.unique(of_link * width + a[found.a].astype(np.int64) * len(pair.b.sizes) + b[found.b], return_counts=True)
    return counts, digests, links // width, links % width, times


def align_documents(docs: DataFrame, byte_level_file: str, piece_file: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256 of each document.

    Both tokenizers encode a space and the text. Groups lie between places where tokens of both end. Each overlap of two
    tokens is a link. The count of a pair of ids is the number of documents that have it linked; n_best links have the highest
    count of all links of their A id, and count_sum adds the counts of all links. Null and empty texts, and texts that a
    tokenizer does not give back byte by byte, have no tokens: all figures are 0 and groups_sha256 is empty. Repeated rows
    are documents of their own. Both files are read by the caller's process and sent to the executors.
    """
    files = docs.sparkSession.sparkContext.broadcast((Path(byte_level_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes()))
    slim = docs.select(*(F.col(k).alias(f"keep_{i}") for i, k in enumerate(keep)), "text")
    kept = [f"keep_{i}" for i in range(len(keep))]
    figures = ", ".join(f"{c} bigint" for c in COUNTS) + ", groups_sha256 string"
    # a row is a document, or the distinct pairs of a lot with the number of its documents that have them
    rows = StructType([*(slim.schema[k] for k in kept), *StructType.fromDDL(
        f"{figures}, links binary, times binary, lot bigint, pairs array<bigint>, docs array<bigint>")])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(*files.value)
        lot = TaskContext.get().partitionId() << 32
        held, size = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            pairs, index, per_pair = np.unique(np.concatenate([h[2] for h in held]), return_inverse=True, return_counts=True)
            at = 0
            for columns, owner, links, times in held:
                own = index[at:at + len(links)]
                at += len(links)
                cuts = np.searchsorted(owner, np.arange(len(columns["n_a"]) + 1))
                parts = list(zip(cuts, cuts[1:]))
                columns |= {"links": [planes(np.diff(own[low:high], prepend=0)) for low, high in parts],
                            "times": [planes(times[low:high]) for low, high in parts], "lot": [lot] * len(parts)}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[n], schema.field(n).type) if n in columns else pa.nulls(len(parts), schema.field(n).type)
                     for n in schema.names], schema.names)
            yield pa.RecordBatch.from_arrays(
                [pa.array([{"lot": lot, "pairs": pairs, "docs": per_pair}.get(n)], schema.field(n).type) for n in schema.names], schema.names)

        schema = None
        for batch in batches:
            for part in slices(batch, "text"):
                schema = schema or pa.schema([*(part.schema.field(k) for k in kept), *((c, pa.int64()) for c in COUNTS), ("groups_sha256", pa.string()),
                                              ("links", pa.binary()), ("times", pa.binary()), ("lot", pa.int64()),
                                              ("pairs", pa.list_(pa.int64())), ("docs", pa.list_(pa.int64()))])
                counts, digests, *links = align(part.column("text").to_pylist(), pair)
                held.append(({k: part.column(k) for k in kept} | counts | {"groups_sha256": digests}, *links))
                size += len(links[0])
                if size >= LOT_LINKS:
                    yield from flush()
                    held, size, lot = [], 0, lot + 1
        if held:
            yield from flush()

    coded = stored(map_batches(slim, encode, rows), "alignments")
    entries = coded.where("pairs is not null").select("lot", F.posexplode(F.arrays_zip("pairs", "docs")).alias("place", "of")).select(
        "lot", "place", F.col("of.pairs").alias("pair"), F.col("of.docs").alias("docs"))
    width = len(token_pair(*files.value).b.sizes)
    totals = entries.groupBy("pair").agg(F.sum("docs").alias("total")).withColumn("a", F.expr(f"pair div {width}"))
    best = totals.groupBy("a").agg(F.max("total").alias("most"))
    totals = totals.join(best, "a").select("pair", "total", (F.col("total") == F.col("most")).alias("top"))
    counted = entries.join(totals, "pair").select("lot", "place", "total", "top")

    def add_up(key: tuple, own: pa.Table, pairs: pa.Table) -> pa.Table:
        total, top = np.zeros((2, pairs.num_rows), np.int64)
        place = pairs["place"].to_numpy()
        total[place], top[place] = pairs["total"].to_numpy(), pairs["top"].to_numpy()
        sums = {"n_best": [], "count_sum": []}
        for links, times in zip(own["links"].to_pylist(), own["times"].to_pylist()):
            at, times = np.cumsum(from_planes(links)), from_planes(times)
            sums["n_best"].append(int(top[at] @ times))
            sums["count_sum"].append(int(total[at] @ times))
        return own.select([*kept, *COUNTS, "groups_sha256"]).append_column("n_best", pa.array(sums["n_best"], pa.int64())).append_column(
            "count_sum", pa.array(sums["count_sum"], pa.int64()))

    result = StructType([*(slim.schema[k] for k in kept), *StructType.fromDDL(f"{figures}, n_best bigint, count_sum bigint")])
    documents = coded.where("pairs is null").select(*kept, *COUNTS, "groups_sha256", "links", "times", F.col("lot").alias("of_lot"))
    summed = documents.groupBy("of_lot").cogroup(counted.groupBy("lot")).applyInArrow(add_up, result)
    return summed.select(*(F.col(s).alias(k) for s, k in zip(kept, keep)), *COUNTS, "n_best", "count_sum", "groups_sha256")
