"""Licence scan: find licence names and (partly reworded) licence notices in texts.

Names and notices form one suffix automaton. Each text streams through it once. Where a name ends inside the
longest match, it is reported; long matches that follow each other in a notice are chained into a span, whose
coverage is the share of the notice's words that it holds.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame

from pagewise.llm.arrow_text import map_texts, utf8
from pagewise.llm.license_templates import NOTICES, PHRASES
from pagewise.llm.suffix_automaton import SuffixAutomaton, plain_words

SPAN = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("coverage", pa.float64())])
MENTION = pa.struct([("label", pa.string()), ("start", pa.int64())])


class LicenseScanner:
    """Finds mentions of names, and spans of notices, in a list of words."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str]], min_match: int, max_gap: int,
                 min_coverage: float):
        self.labels = [*phrases.values(), *(label for label, _ in notices)]
        self.n_phrases, self.min_match, self.max_gap, self.min_coverage = len(phrases), min_match, max_gap, min_coverage
        self.automaton = SuffixAutomaton(plain_words(t.encode()) for t in [*phrases, *(text for _, text in notices)])
        self.shortest = min([min_match, *(len(x) for x in self.automaton.items[:self.n_phrases])])
        self.places = self._places()

    def _places(self) -> dict[int, dict[int, int]]:
        """For each state, the notices that hold its runs and where the first one ends."""
        places: dict[int, dict[int, int]] = defaultdict(dict)
        for item in range(self.n_phrases, len(self.labels)):
            state = 0
            for end, word in enumerate(self.automaton.items[item]):
                at = state = self.automaton.arcs[state][word]
                while at > 0:
                    places[at].setdefault(item, end)
                    at = self.automaton.link[at]
        return dict(places)

    def scan(self, words: list[bytes]) -> tuple[list[dict], list[dict]]:
        mentions, anchors = [], defaultdict(list)
        found = self.automaton.matches(words, self.shortest)
        for k, (i, state, length) in enumerate(found):
            for item in self.automaton.whole_items(state, length):
                if item < self.n_phrases:
                    mentions.append({"label": self.labels[item], "start": i + 1 - len(self.automaton.items[item])})
            grows = k + 1 < len(found) and found[k + 1][0] == i + 1 and found[k + 1][2] == length + 1
            if length >= self.min_match and not grows:
                for item, end in self.places.get(state, {}).items():
                    anchors[item].append((i, length, end))
        return mentions, [s for item, own in anchors.items() for s in self._chain(item, own)]

    def _chain(self, item: int, anchors: list[tuple[int, int, int]]) -> list[dict]:
        """Join matches that follow each other in both the text and the notice."""
        total, spans, chain = len(self.automaton.items[item]), [], None
        for i, length, end in [*anchors, (1 << 60, 0, 0)]:
            start = i - length + 1
            if chain and start <= chain["end"] + self.max_gap and end > chain["at"]:
                chain["covered"] += min(length, end - chain["at"], i + 1 - chain["end"])
                chain["end"], chain["at"] = i + 1, end
                continue
            if chain and chain["covered"] >= self.min_coverage * total:
                spans.append({"label": self.labels[item], "start": chain["start"], "end": chain["end"],
                              "coverage": min(1.0, chain["covered"] / total)})
            chain = {"start": start, "end": i + 1, "at": end, "covered": length}
        return spans


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: list[tuple[str, str]] | None = None,
                  min_match: int = 4, max_gap: int = 8, min_coverage: float = 0.6) -> DataFrame:
    """Licence mentions and notice spans of each document: doc_id, n_words, mentions, spans.

    Positions count words from 0; span ends are exclusive. A text that is null or empty has no words and no
    finds. Repeated rows each get their own result, and other columns of ``docs`` are not read.
    """
    scanner = LicenseScanner(PHRASES if phrases is None else phrases, NOTICES if notices is None else notices,
                             min_match, max_gap, min_coverage)

    def scan(part: pa.RecordBatch) -> dict:
        n_words, mentions, spans = [], [], []
        for text in utf8(part.column("text")):
            words = plain_words(text)
            m, s = scanner.scan(words)
            n_words.append(len(words))
            mentions.append(m)
            spans.append(s)
        return {"n_words": pa.array(n_words, pa.int64()), "mentions": pa.array(mentions, pa.list_(MENTION)),
                "spans": pa.array(spans, pa.list_(SPAN))}

    return map_texts(docs, scan, "n_words bigint, mentions array<struct<label:string,start:bigint>>, "
                     "spans array<struct<label:string,start:bigint,end:bigint,coverage:double>>", keep=("doc_id",))
