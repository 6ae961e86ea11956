"""Token alignment against the two tokenizer libraries and a plain walk over both lists."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import sentencepiece
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from pagewise.llm import token_alignment
from pagewise.llm.bpe_automaton import byte_letters
from pagewise.llm.merge_path import overlaps
from tests.llm.made_texts import made_documents, made_texts

FILES = [str(Path(os.environ["TOKENIZER_DIR"]) / name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = ["a  b ", " ", "  ", "x\n y", "<s> <|endoftext|> </s>", "▁a b", "tab\t  x", "é ", "\n\n", "don't  ", "a" * 3000,
       "  wide　 gap", "\x1c \x85 y"]


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 50), st.sets(st.integers(1, 49)), st.sets(st.integers(1, 49)), st.sampled_from([1, 3, 64]))
def test_overlaps_equal_all_pairs(size, a, b, piece):
    a, b = (sorted({x for x in ends if x < size} | {size}) for ends in (a, b))
    found = overlaps(np.array(a), np.array(b), piece)
    ranges = lambda ends: list(zip([0, *ends], ends))
    assert list(zip(found.a.tolist(), found.b.tolist())) == [
        (i, j) for i, (s, e) in enumerate(ranges(a)) for j, (t, f) in enumerate(ranges(b)) if max(s, t) < min(e, f)]
    shared = sorted({*a} & {*b})
    assert [a[i - 1] for i in found.group_a] == [b[i - 1] for i in found.group_b] == shared


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    coder, pieces = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    coder.encode_special_tokens = True
    letters = {c: b for b, c in enumerate(byte_letters())}
    out, all_links = [], []
    for text in texts:
        a = coder.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in coder.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                   else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            a, b, bytes_a, bytes_b = [], [], [], []
        ends_a, ends_b = (list(accumulate(map(len, t))) for t in (bytes_a, bytes_b))
        links, groups, i, j = [], [([], [])], 0, 0
        while i < len(a):
            links.append((a[i], b[j]))
            step_a, step_b = ends_a[i] <= ends_b[j], ends_b[j] <= ends_a[i]
            groups[-1][0].extend([a[i]] * step_a)
            groups[-1][1].extend([b[j]] * step_b)
            i, j = i + step_a, j + step_b
            if step_a and step_b:
                groups.append(([], []))
        listed = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups[:-1])
        out.append((len(a), len(b), len(groups) - 1, len(links), sha256(listed.encode()).hexdigest() if listed else ""))
        all_links.append(links)
    counts = Counter(pair for links in all_links for pair in set(links))
    most = defaultdict(int)
    for (a, _), count in counts.items():
        most[a] = max(most[a], count)
    return [(*row[:4], sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links), row[4])
            for row, links in zip(out, all_links)]


def test_alignment_equals_plain_walk(spark, monkeypatch):
    docs = made_documents(spark, made_texts(7, 40) + ODD).repartition(3)
    rows = docs.select("doc_id", "text").collect()
    expected = Counter((r.doc_id, *figures) for r, figures in zip(rows, plain_alignment([r.text for r in rows])))
    found = lambda: Counter(tuple(r) for r in token_alignment.align_documents(docs, *FILES).collect())
    assert found() == expected
    monkeypatch.setattr(token_alignment, "LOT_LINKS", 1)
    assert found() == expected


def test_alignment_of_no_documents(spark):
    assert token_alignment.align_documents(made_documents(spark, [None]).limit(0), *FILES).count() == 0
    assert {tuple(r) for r in token_alignment.align_documents(made_documents(spark, [None, ""]), *FILES).collect()} == {
        (0, 0, 0, 0, 0, 0, 0, ""), (1, 0, 0, 0, 0, 0, 0, "")}
