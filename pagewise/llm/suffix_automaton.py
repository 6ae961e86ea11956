"""A generalised suffix automaton over word sequences, with matching statistics for streamed texts."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence

#: Lower-cases A-Z and turns every other ASCII byte but digits and letters into a space.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
                   for c in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: runs of ASCII letters, digits and all non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


class SuffixAutomaton:
    """Recognises every run of consecutive words of a set of items.

    State 0 is the empty run. ``length[s]`` is the longest run of state ``s``; ``link[s]`` the state of its longest
    suffix that occurs in more places. ``whole[s]`` lists the items whose whole sequence is a run of ``s``.
    """

    def __init__(self, items: Iterable[Sequence[Hashable]]):
        self.arcs: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.items = [list(item) for item in items]
        for item in self.items:
            last = 0
            for word in item:
                last = self._extend(last, word)
        self.whole: dict[int, list[int]] = {}
        for i, item in enumerate(self.items):
            if item:
                self.whole.setdefault(self.state_of(item), []).append(i)
        self._nearest_whole = self._nearest(self.whole)

    def _state(self, length: int, link: int, arcs: dict) -> int:
        self.arcs.append(arcs)
        self.link.append(link)
        self.length.append(length)
        return len(self.arcs) - 1

    def _extend(self, last: int, word: Hashable) -> int:
        if word in self.arcs[last]:
            return self._split(last, word)
        new, at = self._state(self.length[last] + 1, 0, {}), last
        while at >= 0 and word not in self.arcs[at]:
            self.arcs[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, word)
        return new

    def _split(self, at: int, word: Hashable) -> int:
        """The state whose longest run is that of ``at`` plus ``word``, parted from longer runs if need be."""
        old = self.arcs[at][word]
        if self.length[old] == self.length[at] + 1:
            return old
        new = self._state(self.length[at] + 1, self.link[old], dict(self.arcs[old]))
        self.link[old] = new
        while at >= 0 and self.arcs[at].get(word) == old:
            self.arcs[at][word] = new
            at = self.link[at]
        return new

    def _nearest(self, marked: dict[int, list[int]]) -> list[int]:
        """For each state the marked state nearest on its way to the empty run, itself included; else 0."""
        near = [0] * len(self.link)
        for s in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            near[s] = s if s in marked else near[self.link[s]]
        return near

    def state_of(self, run: Sequence[Hashable]) -> int:
        state = 0
        for word in run:
            state = self.arcs[state][word]
        return state

    def matches(self, words: Sequence[Hashable], shortest: int) -> list[tuple[int, int, int]]:
        """Matching statistics: (position, state, length) of the longest run that ends at each position.

        Positions whose longest run has fewer than ``shortest`` words are left out.
        """
        arcs, link, longest = self.arcs, self.link, self.length
        found, state, length = [], 0, 0
        for i, word in enumerate(words):
            step = arcs[state].get(word)
            if step is None:
                while state and step is None:
                    state = link[state]
                    step = arcs[state].get(word)
                length = longest[state]
                if step is None:
                    continue
            state = step
            length += 1
            if length >= shortest:
                found.append((i, state, length))
        return found

    def whole_items(self, state: int, length: int) -> Iterable[int]:
        """Items that end, whole, where a run of this state and length ends."""
        at = self._nearest_whole[state]
        while at:
            for item in self.whole[at]:
                if len(self.items[item]) <= length:
                    yield item
            at = self._nearest_whole[self.link[at]]
