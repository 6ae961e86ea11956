"""Line de-duplication across documents by overlapping windows.

A line ends at a line feed, or at the end of a sentence, because web texts often hold whole passages in one line. Long lines
are divided further, before words picked by their hash among their neighbours, so that copies of a passage are divided alike
wherever it starts. A window is three lines in a row, or a run of such pieces with at least RUN_WORDS words. Any 50 words
in a row hold a whole window. A window that has occurred before, in a document with a smaller id or earlier in the same
one, is a repeat; the pieces under all repeats of a document are cut.

Only the hashes of windows and the keys of documents are shuffled to find repeats. Where they stand is worked out again
from the text when it is cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from pagewise.llm.arrow_text import map_batches, slices, utf8
from pagewise.llm.components import stored
from pagewise.llm.jaccard_join import row_key
from pagewise.llm.numeric_text import RunHashes, TextBlock

WINDOW_LINES = 3
#: Shorter runs of words that are not whole lines are common phrases.
RUN_WORDS = 20
#: So many words in a row hold at least one start of a piece. A passage of 6 * PICK_WORDS + 2 words holds a whole window.
PICK_WORDS = 8
LAST_ID = (1 << 63) - 1
FOLDED = ["window", "doc", "row_key", "settled"]
#: Sets the hashes of different texts apart.
SPREAD = np.int64(0x1E3779B97F4A7C15)


def line_ranges(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges of the lines that are not empty; a line feed or space that ends a line is not part of it."""
    b = block.bytes
    sentence = np.zeros(len(b), bool)
    sentence[1:] = (b[1:] == 32) & ((b[:-1] == ord(".")) | (b[:-1] == ord("!")) | (b[:-1] == ord("?")))
    ends = np.flatnonzero((b == 10) | sentence)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    full = ends > starts
    return starts[full], ends[full]


def word_ranges(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges of the words; in scripts without spaces (Chinese, Japanese, Thai, Lao) each character is one."""
    b = block.bytes
    inside = ~((b == 32) | ((b >= 9) & (b <= 13)))
    alone = (b >= 0xE3) & (b <= 0xE9)
    alone[:-1] |= (b[:-1] == 0xE0) & (b[1:] >= 0xB8) & (b[1:] <= 0xBB)
    before = np.concatenate([[False], inside[:-1]])
    return np.flatnonzero(inside & (alone | ~before)), np.flatnonzero(before & (alone | ~inside))


def sliding(best: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The least or largest of each PICK_WORDS values in a row."""
    width = 1
    while width < PICK_WORDS:
        step = min(width, PICK_WORDS - width)
        values, width = best(values[:-step], values[step:]), width + step
    return values


@dataclass
class Pieces:
    """Lines and their pieces: byte ranges, text and line number of each piece, first word of each piece."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    line: np.ndarray
    word: np.ndarray
    n_words: int


def divide(block: TextBlock) -> Pieces:
    """Each PICK_WORDS words in a row that do not start a line have a piece start before the one with the least hash."""
    line_starts, line_ends = line_ranges(block)
    starts, ends = word_ranges(block)
    hashes = block.runs.of(starts, ends)
    first = np.searchsorted(starts, line_starts)
    hashes[first[first < len(starts)]] = 0
    edge = np.zeros(PICK_WORDS - 1, np.uint64)
    least = sliding(np.minimum, np.concatenate([edge, hashes, edge]))
    picked = np.flatnonzero((sliding(np.maximum, least) == hashes) & (hashes > 0))
    begin = np.sort(np.concatenate([line_starts, starts[picked]]))
    return Pieces(begin, np.sort(np.concatenate([line_ends, ends[picked - 1]])), block.text_of(begin),
                  np.searchsorted(line_starts, begin, side="right") - 1, np.searchsorted(starts, begin), len(starts))


def windows(block: TextBlock, p: Pieces, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first piece, piece after the last one, and hash of each window. A text of fewer lines is one window as a whole."""
    counts = np.bincount(p.text, minlength=len(block.bounds) - 1)
    after = np.cumsum(counts)
    word = np.append(p.word, p.n_words)
    # runs of pieces, each as short as RUN_WORDS allows
    first = np.arange(len(p.text))
    last = np.searchsorted(word, p.word + RUN_WORDS)
    whole = last <= after[p.text]
    first, last = first[whole], last[whole]
    # runs of whole lines, unless the shorter runs in them already reach from end to end
    head = np.flatnonzero(np.diff(p.line, prepend=-1))
    owner = p.text[head]
    lines = np.bincount(owner, minlength=len(counts))
    until = np.arange(len(head)) + np.minimum(size, lines[owner])
    inside = until <= np.cumsum(lines)[owner]
    head, until = head[inside], np.append(head, len(p.text))[until[inside]]
    latest = np.full(len(p.text) + 1, -1)
    latest[last] = first
    new = latest[until] < head
    first, last = np.concatenate([first, head[new]]), np.concatenate([last, until[new]])
    return p.text[first], first, last, RunHashes(block.runs.of(p.starts, p.ends)).of(first, last)


def repeated_windows(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """row_key and hashes: the windows of each document that a document with a smaller id has too. A row may have several rows.

    Repeats within one Arrow batch are settled there, so of a widespread window each batch passes on one row only.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            docs_of, rows_of = batch.column("doc").to_numpy(), batch.column("row_key").to_numpy()
            at = 0
            for part in slices(batch, "text"):
                block = TextBlock(utf8(part.column("text")))
                owner, _, _, hashes = windows(block, divide(block), size)
                found.append((hashes.view(np.int64), owner + at))
                at += part.num_rows
            if not found:
                continue
            hashes, owner = (np.concatenate(x) for x in zip(*found))
            # documents by their place in the order of all; rows repeated in id and text share one
            order = np.lexsort((rows_of, docs_of))
            new = np.diff(docs_of[order], prepend=docs_of[order[0]]).astype(bool) | np.diff(rows_of[order], prepend=rows_of[order[0]]).astype(bool)
            place = np.empty(len(order), np.int64)
            place[order] = np.cumsum(new)
            order = order[np.searchsorted(np.cumsum(new), np.arange(new.sum() + 1))]
            by_hash = np.lexsort((place[owner], hashes))
            hashes, rank = hashes[by_hash], place[owner][by_hash]
            new = np.ones(len(hashes), bool)
            new[1:] = hashes[1:] != hashes[:-1]
            head = rank[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(hashes) else rank
            # rows of one document one after another, which compress well
            heads = np.flatnonzero(new)[np.argsort(rank[new], kind="stable")]
            doc = order[rank[heads]]
            yield pa.RecordBatch.from_arrays([pa.array(hashes[heads]), pa.array(docs_of[doc]), pa.array(rows_of[doc]),
                                              pa.nulls(len(heads), pa.list_(pa.int64()))], FOLDED)
            later = np.flatnonzero(rank != head)
            later = later[np.argsort(rank[later], kind="stable")]
            if len(later):
                docs_with, starts = np.unique(rank[later], return_index=True)
                keys = pa.array(rows_of[order[docs_with]])
                yield pa.RecordBatch.from_arrays([keys, pa.array(docs_of[order[docs_with]]), keys, pa.ListArray.from_arrays(
                    pa.array(np.append(starts, len(later)), pa.int32()), pa.array(hashes[later]))], FOLDED)

    slim = docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).cast("bigint").alias("doc"), row_key().alias("row_key"), "text")
    rows = map_batches(slim, fold, "window bigint, doc bigint, row_key bigint, settled array<bigint>")
    head = F.expr("first(row_key) over (partition by settled is null, window order by doc, row_key)")
    later = rows.withColumn("head", head).where("settled is not null or row_key <> head")
    return later.select("row_key", F.coalesce("settled", F.array("window")).alias("hashes"))


def cut_lines(texts: list[bytes], repeated: pa.Array, size: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The texts without their repeated windows, how many lines each had, and how many of these were cut or shortened.

    ``repeated`` lists the hashes of each text's windows that an earlier document has. Of the others the first occurrence stays.
    """
    p = divide(block := TextBlock(texts))
    counts = np.bincount(p.text, minlength=len(texts))
    before = np.cumsum(counts) - counts
    lines = np.bincount(p.text[np.flatnonzero(np.diff(p.line, prepend=-1))], minlength=len(texts))
    owner, first, last, hashes = windows(block, p, size)
    own = lambda text, values: values.view(np.int64) + (text + 1) * SPREAD
    keys = own(owner, hashes)
    sizes = pc.list_value_length(repeated).fill_null(0).to_numpy(zero_copy_only=False)
    known = np.isin(keys, own(np.repeat(np.arange(len(texts)), sizes), repeated.flatten().to_numpy(zero_copy_only=False)))
    order = np.lexsort((first, keys))
    new = np.ones(len(order), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    head = np.empty(len(order), np.int64)
    head[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else order
    start = np.where(known, first, np.maximum(first, last[head]))
    cut = (known | (head != np.arange(len(head)))) & (start < last)
    change = np.zeros(len(p.text) + 1, np.int64)
    np.add.at(change, start[cut], 1)
    np.add.at(change, last[cut], -1)
    gone = np.cumsum(change)[:-1] > 0
    out, lost = list(texts), np.bincount(p.text[np.flatnonzero(gone)[np.diff(p.line[gone], prepend=-1) > 0]], minlength=len(texts))
    for i in np.flatnonzero(lost):
        here = slice(before[i], before[i] + counts[i])
        # each kept piece takes along what stands before the next one
        begin = np.append(p.starts[here] - block.bounds[i], len(texts[i]))
        out[i] = b"" if gone[here].all() else texts[i][:begin[0]] + b"".join(
            texts[i][begin[k]:begin[k + 1]] for k in np.flatnonzero(~gone[here]))
    return out, lines, lost


def _with_repeats(docs: DataFrame, size: int) -> DataFrame:
    """``docs`` with a column _repeated: hashes of the windows that earlier documents have."""
    found = stored(repeated_windows(docs, size), "repeated-windows").groupBy(F.col("row_key").alias("_row_key")).agg(
        F.flatten(F.collect_list("hashes")).alias("_repeated"))
    return docs.withColumn("_row_key", row_key()).join(found, "_row_key", "left").drop("_row_key")


def report_repeated_lines(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """doc_id, n_lines, n_removed (lines cut or shortened) and text (without repeated passages) of each document.

    Null texts stay null, with no lines. Rows repeated in id and text count as one document, so they do not repeat each
    other. A null id counts as the largest. Other columns of ``docs`` are not read.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts, lines, lost = cut_lines(utf8(part.column("text")), part.column("_repeated"), size)
                null = part.column("text").is_null().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(lines), pa.array(lost), pa.array(texts, pa.binary(), mask=null).cast(pa.string())],
                    ["doc_id", "n_lines", "n_removed", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(_with_repeats(docs.select("doc_id", "text"), size), cut,
                       f"doc_id {kind}, n_lines bigint, n_removed bigint, text string")


def drop_repeated_lines(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """``docs`` with repeated lines and passages cut from the texts; a document of which nothing is left goes.

    All columns stay, and ``n_chars``, if there is one, follows a changed text. Null and empty texts stay as they are.
    """
    schema = docs.schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts, _, lost = cut_lines(utf8(part.column("text")), part.column("_repeated"), size)
                changed = lost > 0
                arrays = {n: part.column(n) for n in schema.names}
                old = arrays["text"]
                new = [t.decode() if c else o for t, o, c in zip(texts, old.to_pylist(), changed)]
                arrays["text"] = pa.array(new, old.type)
                if "n_chars" in arrays:
                    arrays["n_chars"] = pa.array([len(t) if c else n for t, n, c in zip(
                        new, arrays["n_chars"].to_pylist(), changed)], arrays["n_chars"].type)
                yield pa.RecordBatch.from_arrays(list(arrays.values()), schema.names).filter(
                    pa.array([not c or bool(t.strip()) for t, c in zip(texts, changed)], pa.bool_()))

    return map_batches(_with_repeats(docs, size), cut, schema)
