"""Benchmark decontamination: find and cut passages that training texts share with test items.

The test items form suffix automata. Each text streams through them once; wherever the longest match has at
least ``window`` words, all its words are hit. An item shorter than a window counts when it occurs whole.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pagewise.llm.arrow_text import map_texts, replace_texts, utf8
from pagewise.llm.suffix_automaton import SuffixAutomaton, plain_words

#: Words of items that one automaton holds. More items form further automata, through which the texts pass in turn.
BLOCK_WORDS = 100_000

WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])


class ItemMatcher:
    """Finds the words of a text that stand in a window of any item, and those items."""

    def __init__(self, items: list[tuple[int | None, list[bytes]]], window: int):
        self.ids = [item_id for item_id, _ in items]
        self.window = window
        self.automaton = SuffixAutomaton(words for _, words in items)
        self.shortest = min((min(window, len(words)) for _, words in items if words), default=window)
        link, length = self.automaton.link, self.automaton.length
        # for each state the one that holds its last `window` words
        self.last_window = [0] * len(link)
        for s in sorted(range(1, len(link)), key=length.__getitem__):
            if length[s] >= window:
                self.last_window[s] = self.last_window[link[s]] or s
        owners = defaultdict(set)
        for i, (_, words) in enumerate(items):
            for _, state, n in self.automaton.matches(words, window):
                owners[self.last_window[state]].add(i)
        self.owners = dict(owners)

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Hit spans (start, exclusive end; may overlap) and ids of the items with a window in the text."""
        spans, found = [], set()
        for i, state, length in self.automaton.matches(words, self.shortest):
            if length >= self.window:
                spans.append((i + 1 - length, i + 1))
                found |= self.owners[self.last_window[state]]
            for item in self.automaton.whole_items(state, length):
                if len(self.automaton.items[item]) < self.window:
                    spans.append((i + 1 - len(self.automaton.items[item]), i + 1))
                    found.add(item)
        return spans, {self.ids[i] for i in found}


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Disjoint spans in order that cover the same words."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def item_blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """The items in blocks of bounded size, fetched one partition at a time."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        words = plain_words((row.text or "").encode())
        if block and size + len(words) > block_words:
            yield block
            block, size = [], 0
        if words:
            block.append((row.item_id, words))
            size += len(words)
    if block:
        yield block


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """Overlap of each document with the items: doc_id, text, n_words, spans, items.

    ``spans`` are disjoint word ranges (from 0, end exclusive), ``items`` the distinct ids. Null or empty texts and
    items have no words and match nothing. Repeated rows each get their own result; an item without an id marks
    words but is not listed.
    """
    schema = "n_words bigint, spans array<struct<start:bigint,end:bigint>>, items array<bigint>"
    out = docs.select("doc_id", "text", F.lit(0).cast("bigint").alias("n_words"),
                      F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)").alias("spans"),
                      F.expr("cast(array() as array<bigint>)").alias("items"))
    for block in list(item_blocks(benchmark, block_words)) or [[]]:
        matcher = ItemMatcher(block, window)

        def match(part: pa.RecordBatch, matcher: ItemMatcher = matcher) -> dict:
            n_words, spans, items = [], [], []
            for text, old, ids in zip(utf8(part.column("text")), part.column("spans").to_pylist(),
                                      part.column("items").to_pylist()):
                words = plain_words(text)
                hit, found = matcher.match(words)
                n_words.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in merged(hit + [(s["start"], s["end"]) for s in old])])
                items.append(sorted((found | set(ids)) - {None}))
            return {"n_words": pa.array(n_words, pa.int64()), "spans": pa.array(spans, pa.list_(SPAN)),
                    "items": pa.array(items, pa.list_(pa.int64()))}

        out = map_texts(out, match, schema, keep=("doc_id", "text"), read=("spans", "items"))
    return out


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given word ranges; what stands between two cut words goes too."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_share: float = 0.5,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` without benchmark passages, with the columns of ``docs``.

    Matches of at least ``window`` words are cut from the text; a document with more than ``max_share`` of its words
    in such matches, whichever items they belong to, is dropped. Documents without a match, null and empty texts included, stay as they are.
    """
    matchers = [ItemMatcher(block, window) for block in item_blocks(benchmark, block_words)]

    def clean(texts: list[str | None]) -> list[str | None]:
        out = []
        for text in texts:
            words = plain_words((text or "").encode())
            spans = merged([span for matcher in matchers for span in matcher.match(words)[0]])
            hit = sum(b - a for a, b in spans)
            out.append(text if not hit else None if hit > max_share * len(words) else cut_words(text, spans))
        return out

    return replace_texts(docs, clean) if matchers else docs
