"""Byte-pair encoding by an automaton whose arcs are tokens, compiled from the merge list.

The automaton accepts exactly the token sequences that merging produces. It starts with one arc per symbol, any symbol
after any other. Each merge (u, v), in order, adds a gadget: an arc for the joined token that starts where u's arc starts
and ends where v's arc ends, and a state after u from which v can no longer be taken. Whether token b may follow token a
therefore depends only on the merges between the right-hand parts of a and the left-hand parts of b. The gadgets are
stored as tables; the arcs between whole tokens are filled in when they are first taken.

A word is encoded by moving over its symbols: at each place exactly one token ends that may follow the state reached
at its start. Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import regex

#: Pairs of tokens, and distinct pieces of text, whose arcs and codes a worker keeps. The tables start afresh when they are full.
ARC_CACHE = 1_000_000
PIECE_CACHE = 600_000
NEVER = 1 << 60


class MergeAutomaton:
    """Transitions between tokens. Symbols and tokens are strings; ``end`` marks the last symbol of a word."""

    def __init__(self, merges: list[tuple[str, str]], end: str):
        self.end = end
        self.gadgets = {pair: rank for rank, pair in reversed(list(enumerate(merges)))}
        self.parts: dict[str, tuple[str, str, int]] = {}
        for (left, right), rank in self.gadgets.items():
            token = left + right
            if token not in self.parts or rank < self.parts[token][2]:
                self.parts[token] = (left, right, rank)
        self.reachable: dict[str, bool] = {}
        self.arcs: dict[tuple[str, str], bool] = {}
        self.tokens = {t for t in self.parts if self.exists(t)}
        self.tails = {t[i:] for t in self.tokens for i in range(len(t.removesuffix(end)))}

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The parts at one edge of a token, each with the merge that swallows it."""
        out, until = [], NEVER
        while True:
            out.append((token, until))
            if token not in self.parts:
                return out
            until = self.parts[token][2]
            token = self.parts[token][side]

    def _apart(self, left: str, right: str, before: int) -> bool:
        """No merge earlier than ``before`` joins the two tokens' parts across their border.

        Equal merges go from left to right: the part at the left is swallowed first, the one at the right is not.
        """
        starts = self._edge(right, 0)
        for a, a_until in self._edge(left, 1):
            for b, b_until in starts:
                rank = self.gadgets.get((a, b), NEVER)
                if rank < before and rank < a_until and rank <= b_until and rank != NEVER:
                    return False
        return True

    def exists(self, token: str) -> bool:
        """Merging the token's own symbols gives this one token."""
        if token not in self.parts:
            return True
        known = self.reachable.get(token)
        if known is None:
            left, right, rank = self.parts[token]
            known = self.exists(left) and self.exists(right) and self._apart(left, right, rank)
            self.reachable[token] = known
        return known

    def follows(self, left: str, right: str) -> bool:
        """There is an arc for ``right`` from the state after ``left``."""
        if len(self.arcs) >= ARC_CACHE:
            self.arcs.clear()
        known = self.arcs[left, right] = self._apart(left, right, NEVER)
        return known

    def encode(self, word: str) -> list[str]:
        """The tokens of one word."""
        size, arcs, tokens, tails = len(word), self.arcs, self.tokens, self.tails
        came = [""] * (size + 1)
        for stop in range(1, size + 1):
            tail = self.end if stop == size else ""
            token = word[stop - 1] + tail
            start = stop - 1
            while True:
                if token in tokens or start + 1 == stop:
                    if not start:
                        came[stop] = token
                        break
                    known = arcs.get((came[start], token))
                    if known or known is None and self.follows(came[start], token):
                        came[stop] = token
                        break
                start -= 1
                token = word[start] + token
                if start < 0 or token not in tails:
                    raise ValueError(f"no token ends at {stop} in {word!r}")
        found, stop = [], size
        while stop:
            found.append(came[stop])
            stop -= len(came[stop]) - (len(self.end) if stop == size else 0)
        return found[::-1]


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if it is printable in Latin-1, else one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Codes(dict):
    """Ids by piece of text, worked out on first use."""

    def __init__(self, code):
        super().__init__()
        self.code = code

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= PIECE_CACHE:
            self.clear()
        value = self[piece] = self.code(piece)
        return value


class BpeTokenizer:
    """Encodes and decodes as the definition in a tokenizer file (JSON text) says.

    The definition must have NFC, white space to one space, and lower case as its normaliser, a split pattern whose matches
    are kept, byte letters, and merges with a word-end suffix; ``ValueError`` says what else it has.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        split = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        if steps != ["NFC", "Replace", "Lowercase"] or not split.get("invert") or spec["decoder"] is not None \
                or not spec["model"].get("end_of_word_suffix"):
            raise ValueError("this tokenizer definition has other steps than the encoder knows")
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.automaton = MergeAutomaton([tuple(m) for m in model["merges"]], model["end_of_word_suffix"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.word = regex.compile(split["pattern"]["Regex"])
        self.letters = byte_letters()
        self.labels = {i: t for t, i in (self.ids | self.special).items()}
        self.codes = Codes(self._code)

    def _code(self, piece: str) -> bytes:
        """The ids of a piece of normalised text, as bytes."""
        words = self.word.findall(piece)
        if words != [piece]:
            return b"".join([self.codes[word] for word in words])
        symbols = piece if piece.isascii() and piece.isprintable() else "".join([self.letters[b] for b in piece.encode()])
        return array("i", [self.ids[t] for t in self.automaton.encode(symbols)]).tobytes()

    def _pieces(self, text: str) -> list[str]:
        """Normalised text cut at white space, which no word crosses."""
        text = text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")
        # these four count as white space for str.split, but not for the split pattern
        return [text.lower()] if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.lower().split()

    def encode(self, text: str) -> np.ndarray:
        """Token ids. The strings of special tokens in a text stand for these tokens."""
        code, at = [], 0
        if "<" in text or len(self.special) > 2:
            for m in self.special_pattern.finditer(text):
                code += map(self.codes.__getitem__, self._pieces(text[at:m.start()]))
                code.append(np.int32(self.special[m[0]]).tobytes())
                at = m.end()
        code += map(self.codes.__getitem__, self._pieces(text[at:] if at else text))
        return np.frombuffer(b"".join(code), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The labels of the tokens with a space between; unknown ids are left out."""
        try:
            return " ".join(map(self.labels.__getitem__, ids))
        except KeyError:
            return " ".join(self.labels[i] for i in ids if i in self.labels)


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> BpeTokenizer:
    """The compiled tokenizer; a worker process compiles each definition once."""
    return BpeTokenizer(definition)
