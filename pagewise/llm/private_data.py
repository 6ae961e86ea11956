"""Personal data and secrets: propose spans with high recall, score them with boosted trees, select by threshold.

Kinds with a fixed format (e-mail, IP address, card, phone) are decided by that format. For secrets, bank accounts and
national ids, trees trained on invented examples weigh format and context. Each kind's threshold is the lowest score that
kept the wanted precision on other invented examples.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pagewise.llm.arrow_text import map_texts, replace_texts
from pagewise.llm.boosted_trees import BoostedTrees, threshold_for
from pagewise.llm.private_candidates import (FIXED_KINDS, KINDS, LEARNED_KINDS, describe, fixed_spans, made_up_examples,
                                             proposals)

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])


@dataclass
class PrivateDataFinder:
    trees: BoostedTrees
    thresholds: dict[str, float]

    def find(self, text: str) -> list[tuple[str, int, int, float]]:
        """Selected spans (kind, start, exclusive end, score) by start, then kind.

        Of overlapping learned spans the best one stays; one that overlaps a fixed-format span goes.
        """
        fixed = [(*span, 1.0) for span in fixed_spans(text)]
        found = list(dict.fromkeys(proposals(text)))
        if found:
            scores = self.trees.score(np.array([describe(text, *c) for c in found]))
            good = sorted(((s, c) for s, c in zip(scores.tolist(), found) if s >= self.thresholds[c[0]]),
                          key=lambda x: (-x[0], x[1][1] - x[1][2], x[1][1]))
            taken = bytearray(len(text))
            for _, start, end, _ in fixed:
                taken[start:end] = b"\1" * (end - start)
            for score, (kind, start, end) in good:
                if taken.find(1, start, end) < 0:
                    fixed.append((kind, start, end, score))
                    taken[start:end] = b"\1" * (end - start)
        return sorted(fixed, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


@lru_cache(maxsize=4)
def train_finder(examples: int = 4000, precision: float = 0.98, seed: int = 11) -> PrivateDataFinder:
    """Train on invented examples, then set each kind's threshold on as many others."""
    (rows, labels, _), (held, truth, kinds) = (
        (np.array([describe(*e[:4]) for e in part]), np.array([e[4] for e in part]), np.array([e[1] for e in part]))
        for part in (list(made_up_examples(examples, seed)), list(made_up_examples(examples, seed + 1))))
    trees = BoostedTrees().fit(rows, labels)
    scores = trees.score(held)
    return PrivateDataFinder(trees, {k: max(0.5, threshold_for(scores[kinds == k], truth[kinds == k], precision))
                                     for k in LEARNED_KINDS})


def find_private_data(docs: DataFrame, finder: PrivateDataFinder | None = None) -> DataFrame:
    """doc_id and spans (kind, start, end, score) of each document; offsets count code points, ends are exclusive.

    Null and empty texts have no spans. Repeated rows each get their own result; other columns are not read.
    """
    finder = finder or train_finder()

    def find(part: pa.RecordBatch) -> dict:
        rows = [[dict(zip(("kind", "start", "end", "score"), s)) for s in finder.find(text or "")]
                for text in part.column("text").to_pylist()]
        return {"spans": pa.array(rows, pa.list_(SPAN))}

    return map_texts(docs, find, "spans array<struct<kind:string,start:bigint,end:bigint,score:double>>",
                     keep=("doc_id",))


def redact(docs: DataFrame, finder: PrivateDataFinder | None = None) -> DataFrame:
    """``docs`` with each found span replaced by its kind in square brackets; overlapping spans become one."""
    finder = finder or train_finder()

    def clean(text: str | None) -> str | None:
        parts, at = [], 0
        for kind, start, end, _ in finder.find(text or ""):
            if start >= at:
                parts += [text[at:start], f"[{kind}]"]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    return replace_texts(docs, lambda texts: [clean(t) for t in texts])


__all__ = ["FIXED_KINDS", "KINDS", "LEARNED_KINDS", "PrivateDataFinder", "find_private_data", "redact", "train_finder"]
