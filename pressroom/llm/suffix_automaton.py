"""Repetitions in one sequence of words by a suffix automaton and link-cut access.

Each state of the automaton stands for the suffixes that end at the same
places; following its links from the state of a whole prefix visits all
suffixes of that prefix, longest first. Every state carries the place where it
last ended. Appending word i gives the whole path to the root the colour i, as
the access operation of a link-cut tree does, and the path falls into few
segments of one older colour e: the suffixes in it ended at e before. If the
longest of them has m words and the distance p = i - e is at most m, the last
m + p words repeat with period p. The tree is complete before the colouring
starts, so each heavy path keeps its segments in a plain stack.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence


class SuffixTree:
    """The links of the suffix automaton of ``words``, with a heavy child chosen per state."""

    def __init__(self, words: Sequence[int]):
        self.length, self.link, steps = [0], [-1], [{}]
        self.prefix_state, last = [], 0
        for word in words:
            new = len(steps)
            self.length.append(self.length[last] + 1)
            self.link.append(0)
            steps.append({})
            at = last
            while at >= 0 and word not in steps[at]:
                steps[at][word] = new
                at = self.link[at]
            if at >= 0:
                self.link[new] = self._ending_at(at, word, steps)
            self.prefix_state.append(new)
            last = new
        self._choose_heavy_paths()

    def _ending_at(self, at: int, word: int, steps: list[dict[int, int]]) -> int:
        """The state of exactly the words of ``at`` and ``word``, split from a longer one if need be."""
        to = steps[at][word]
        if self.length[to] == self.length[at] + 1:
            return to
        part = len(steps)
        self.length.append(self.length[at] + 1)
        self.link.append(self.link[to])
        steps.append(steps[to].copy())
        self.link[to] = part
        while at >= 0 and steps[at].get(word) == to:
            steps[at][word] = part
            at = self.link[at]
        return part

    def _choose_heavy_paths(self) -> None:
        """``top``: the shortest state on each state's heavy path."""
        order = sorted(range(1, len(self.length)), key=self.length.__getitem__)
        below, heavy = [1] * len(self.length), [-1] * len(self.length)
        for state in reversed(order):
            parent = self.link[state]
            below[parent] += below[state]
            if heavy[parent] < 0 or below[state] > below[heavy[parent]]:
                heavy[parent] = state
        self.top = list(range(len(self.length)))
        for state in order:
            if heavy[self.link[state]] == state:
                self.top[state] = self.top[self.link[state]]

    def access(self) -> Iterator[dict[int, int]]:
        """For each prefix in turn: where its suffixes ended last before, with the longest suffix of each place."""
        segments: list[list[tuple[int, int]]] = [[] for _ in self.length]
        for end, state in enumerate(self.prefix_state):
            before: dict[int, int] = {}
            while state > 0:
                path, reach, longest = segments[self.top[state]], self.length[state], 0
                while path and path[-1][0] <= reach:
                    longest, colour = path.pop()
                    before[colour] = max(longest, before.get(colour, 0))
                if path and longest < reach:
                    before[path[-1][1]] = max(reach, before.get(path[-1][1], 0))
                path.append((reach, end))
                state = self.link[self.top[state]]
            yield before


def find_runs(words: Sequence[int], shortest: int, exponent: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal run of at least ``shortest`` words and ``exponent`` periods.

    ``exponent`` is 2 or more. The period of a run is its smallest one, and no
    neighbouring word continues it.
    """
    runs = []
    for end, before in enumerate(SuffixTree(words).access()):
        for place, longest in before.items():
            period = end - place
            length = longest + period
            ends_here = end + 1 == len(words) or words[end + 1] != words[end + 1 - period]
            if ends_here and length >= max(shortest, exponent * period):
                runs.append((end + 1 - length, length, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))
