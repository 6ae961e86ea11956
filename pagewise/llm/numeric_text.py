"""Texts as numpy arrays: words, lines and their 64-bit hashes without a Python loop over words.

A hash is a polynomial in a fixed odd base modulo 2**64. It depends on the content alone, not on where it stands, so
hashes agree between tasks and machines. Two given different contents agree by chance about once in 2**64 cases.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pagewise.llm.arrow_text import AFTER_TASK

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
MIX = np.uint64(0xD6E8FEB86659FD93)

_powers: dict[int, np.ndarray] = {}
AFTER_TASK.append(_powers.clear)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = _powers[int(base)] = np.cumprod(steps)
    return have[:n]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each value over all 64; different values stay different."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(32))


class RunHashes:
    """Hashes of any run of a sequence of numbers, from one pass of running sums."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(values)), out=self.sums[1:])
        self.back = powers(INVERSE, len(values) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scramble((self.sums[ends] - self.sums[starts]) * self.back[starts])


@dataclass
class Words:
    """The words of several texts: byte range, text number and hash of each."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray


class TextBlock:
    """Several UTF-8 texts as one byte array; each is followed by one line feed."""

    def __init__(self, texts: list[bytes]):
        self.n = len(texts)
        self.bytes = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        self.bounds = np.zeros(self.n + 1, np.int64)
        np.cumsum([len(t) + 1 for t in texts], out=self.bounds[1:])
        self.runs = RunHashes(self.bytes)

    def words(self) -> Words:
        """Runs of anything but ASCII white space."""
        b = self.bytes
        inside = np.zeros(len(b) + 1, bool)
        inside[1:] = ~((b == 32) | ((b >= 9) & (b <= 13)))
        change = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = change[::2], change[1::2]
        return Words(starts, ends, self.text_of(starts), self.runs.of(starts, ends))

    def text_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, places, side="right") - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(sums[self.bounds])


def grams(words: Words, n: int, runs: RunHashes | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``n`` words within one text: place of the first word, and hash."""
    last = len(words.text) - n + 1
    if last <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(words.text[:last] == words.text[n - 1:])
    return first, (runs or RunHashes(words.hashes)).of(first, first + n)


def repeated(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two flags per value: it is equal to another one of its text; it is equal to an earlier one."""
    keys = hashes + scramble(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, later
