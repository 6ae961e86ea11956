"""Two tokenizers over the same texts: a byte-level BPE (A) and a sentencepiece model (B)."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken

from pagewise.llm.bpe_automaton import byte_letters

#: Words whose ids a worker keeps, and characters of the longest one. The table starts afresh when it is full.
KNOWN_WORDS = 400_000
KNOWN_LENGTH = 48
#: The id of a text whose tokens do not add up to its bytes.
BROKEN = -1
#: What the byte-level tokenizer splits texts with before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Neither tokenizer has a token over such a space: A splits here, and no piece of B has a space after another character.
BORDER = re.compile(r"(?<=\S) ")
#: A space that is no border.
INNER_SPACE = re.compile(r"\s ")


class Words(dict):
    """Token ids by word, as bytes of 32-bit numbers, worked out on first use."""

    def __init__(self, encode: Callable[[str], list[int]], labels: list[bytes]):
        super().__init__()
        self.encode, self.labels = encode, labels
        self.sizes = np.array([len(t) for t in labels])

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if b"".join([self.labels[i] for i in ids]) != b" " + word.encode():
            ids = [BROKEN]
        value = np.array(ids, np.int32).tobytes()
        if len(word) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = value
        return value


def byte_level(definition: str) -> Words:
    """The words of a byte-level BPE tokenizer file (JSON text) without a normaliser."""
    spec = json.loads(definition)
    vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
    joined = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    split = spec["pre_tokenizer"] or {}
    if spec["normalizer"] or split.get("type") != "ByteLevel" or not split.get("use_regex") or joined != sorted(joined):
        raise ValueError("this tokenizer definition has other steps than plain byte-level merges in the order of the ids")
    letters = {c: b for b, c in enumerate(byte_letters())}
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in t): i for t, i in vocabulary.items() if t not in special}
    coder = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    labels = [b""] * (max(ranks.values()) + 1)
    for label, i in ranks.items():
        labels[i] = label
    return Words(lambda word: coder.encode_ordinary(" " + word), labels)


def sentence_pieces(model: bytes) -> Words:
    """The words of a sentencepiece model whose pieces do not reach over words."""
    coder = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [coder.id_to_piece(i) for i in range(coder.get_piece_size())]
    if any("▁" in p.lstrip("▁") for p in pieces):
        raise ValueError("this model has pieces that reach over several words")
    labels = [bytes([int(p[3:5], 16)]) if coder.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    # the model adds the space before a word, but not to an empty text
    return Words(lambda word: coder.encode(word) if word else [coder.piece_to_id("▁")], labels)


class TokenPair:
    """Encodes texts, with a space before them, by both tokenizers. Strings of special tokens are plain text."""

    def __init__(self, definition: str, model: bytes):
        self.a, self.b = byte_level(definition), sentence_pieces(model)

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """Token ids of A and B as bytes of 32-bit numbers; both are empty if either tokenizer changes the text."""
        if not text:
            return b"", b""
        words = BORDER.split(text) if text[0] == " " or INNER_SPACE.search(text) else text.split(" ")
        return b"".join(map(self.a.__getitem__, words)), b"".join(map(self.b.__getitem__, words))


@lru_cache(maxsize=1)
def token_pair(definition: str, model: bytes) -> TokenPair:
    """A worker process sets up each pair once."""
    return TokenPair(definition, model)
