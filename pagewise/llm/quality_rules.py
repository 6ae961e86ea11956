"""Quality rules on repetition: how much of a text stands inside repeated runs of words and repeated lines.

Rolling hashes of several run lengths are compared within each text, in numpy, for many texts at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pagewise.llm.arrow_text import map_texts, utf8
from pagewise.llm.numeric_text import RunHashes, TextBlock, grams, repeated

#: Largest allowed share of a text's word characters inside runs of so many words that occurred before (published web-text
#: rules).
MAX_REPEATED = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest allowed share of lines that repeat an earlier one, of word characters in such lines, and of symbols per word.
MAX_REPEATED_LINES = 0.30
MAX_REPEATED_LINE_CHARS = 0.20
MAX_SYMBOLS = 0.10
SYMBOLS = b"#*$%&|<>"
SHORT_RUN = 3


def covered_words(first: np.ndarray, n: int, flags: np.ndarray, n_words: int) -> np.ndarray:
    """Which words stand in a flagged run of ``n`` words."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, first[flags], 1)
    np.add.at(edges, np.minimum(first[flags] + n, n_words), -1)
    return np.cumsum(edges[:-1]) > 0


def measure(texts: list[bytes], max_repeated: dict[int, float]) -> dict[str, np.ndarray]:
    block = TextBlock(texts)
    words, count = block.words(), block.n
    chars = np.concatenate([[0], np.cumsum((block.bytes & 0xC0) != 0x80)])
    size = chars[words.ends] - chars[words.starts]
    out = {"n_words": np.bincount(words.text, minlength=count),
           "word_chars": np.bincount(words.text, size, minlength=count).astype(np.int64),
           "n_symbols": block.per_text(np.isin(block.bytes, np.frombuffer(SYMBOLS, np.uint8)))}

    ends = np.flatnonzero(block.bytes == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    line_text = block.text_of(starts[full])
    _, later = repeated(block.runs.of(starts[full], ends[full]), line_text)
    out["n_lines"] = np.bincount(line_text, minlength=count)
    out["n_dup_lines"] = np.bincount(line_text[later], minlength=count)
    inside = later[np.searchsorted(starts[full], words.starts, side="right") - 1]
    out["dup_line_chars"] = np.bincount(words.text[inside], size[inside], minlength=count)

    runs = RunHashes(words.hashes)
    first, hashes = grams(words, SHORT_RUN, runs)
    inside = covered_words(first, SHORT_RUN, repeated(hashes, words.text[first])[0], len(size))
    out["n_repeat_words"] = np.bincount(words.text[inside], minlength=count)
    shares = []
    for n in max_repeated:
        first, hashes = grams(words, n, runs)
        inside = covered_words(first, n, repeated(hashes, words.text[first])[1], len(size))
        shares.append(np.bincount(words.text[inside], size[inside], minlength=count) / np.maximum(out["word_chars"], 1))
    out["repeated_shares"] = np.array(shares).reshape(len(max_repeated), count).T
    return out


def score_repetition(docs: DataFrame, max_repeated: dict[int, float] | None = None, min_words: int = 50,
                     max_repeated_lines: float = MAX_REPEATED_LINES, max_symbols: float = MAX_SYMBOLS,
                     max_repeated_line_chars: float = MAX_REPEATED_LINE_CHARS) -> DataFrame:
    """Repetition figures and verdict of each document.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, n_lines,
    repeated_shares (for each run length of ``max_repeated``, ascending: the share of word characters in runs that
    occurred before in the text).

    ``base_failed``: fewer than ``min_words`` words, or over half of them in runs of three words found twice.
    ``kept``: that is not so, and no share is over its limit. Null and empty texts have no words, so they fail.
    Repeated rows each get their own result; other columns of ``docs`` are not read.
    """
    limits = dict(sorted((MAX_REPEATED if max_repeated is None else max_repeated).items()))

    def score(part: pa.RecordBatch) -> dict:
        m = measure(utf8(part.column("text")), limits)
        base_failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
        kept = (~base_failed & (m["repeated_shares"] <= np.array(list(limits.values()))).all(axis=1)
                & (m["n_dup_lines"] <= max_repeated_lines * m["n_lines"])
                & (m["dup_line_chars"] <= max_repeated_line_chars * m["word_chars"])
                & (m["n_symbols"] <= max_symbols * m["n_words"]))
        longs = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
        return ({k: pa.array(m[k], pa.int64()) for k in longs}
                | {"base_failed": pa.array(base_failed), "kept": pa.array(kept),
                   "repeated_shares": pa.array(list(m["repeated_shares"]), pa.list_(pa.float64()))})

    return map_texts(docs, score, "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                     "n_repeat_words bigint, base_failed boolean, kept boolean, n_lines bigint, "
                     "repeated_shares array<double>", keep=("doc_id",))
