"""One deterministic automaton for many regular expressions over bytes.

Patterns are parsed to a nondeterministic automaton, made deterministic by
subset construction with a fresh start at every byte, and minimised into one
transition array.  A scan then moves many stretches of text forward together,
one array lookup per byte for all patterns."""

from __future__ import annotations

import re

import numpy as np

#: Stretches of text that are scanned side by side.
LANES = 4096


class _Nfa:
    """States with byte-set edges and free edges, built from a pattern."""

    def __init__(self):
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.edges) - 1

    def add(self, pattern: str, ignore_case: bool) -> tuple[int, int]:
        self.text, self.at, self.fold = pattern, 0, ignore_case
        ends = self._choice()
        if self.at < len(pattern):
            raise ValueError(f"unexpected {pattern[self.at]!r} in {pattern!r}")
        return ends

    def _peek(self) -> str:
        return self.text[self.at] if self.at < len(self.text) else ""

    def _take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def _choice(self) -> tuple[int, int]:
        start, end = self.state(), self.state()
        while True:
            first, last = self._sequence()
            self.free[start].append(first)
            self.free[last].append(end)
            if self._peek() != "|":
                return start, end
            self._take()

    def _sequence(self) -> tuple[int, int]:
        start = last = self.state()
        while self._peek() and self._peek() not in "|)":
            begin = self.at
            first, end = self._atom()
            stop = self.at
            least, most = self._count()
            after = self.at
            for i in range(max(least, most or least, 1)):
                if i:  # the atom is built again for every repetition
                    self.at = begin
                    first, end = self._atom()
                    assert self.at == stop
                self.free[last].append(first)
                if i >= least:
                    self.free[last].append(end)
                if most is None and i + 1 == max(least, 1):
                    self.free[end].append(first)
                last = end
            self.at = after
        return start, last

    def _count(self) -> tuple[int, int | None]:
        mark = self._peek()
        if mark and mark in "?*+":
            self._take()
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[mark]
        if m := re.compile(r"\{(\d+)(,?)(\d*)\}").match(self.text, self.at):
            self.at = m.end()
            least = int(m[1])
            return least, int(m[3]) if m[3] else None if m[2] else least
        return 1, 1

    def _atom(self) -> tuple[int, int]:
        char = self._take()
        if char == "(":
            ends = self._choice()
            self._take()
            return ends
        start, end = self.state(), self.state()
        self.edges[start].append((self._set() if char == "[" else self._folded({self._byte(char)}), end))
        return start, end

    def _byte(self, char: str) -> int:
        if char == "\\":
            char = self._take()
            if char == "x":
                self.at += 2
                return int(self.text[self.at - 2:self.at], 16)
        return ord(char)

    def _set(self) -> frozenset[int]:
        found: set[int] = set()
        while (char := self._take()) != "]":
            low = self._byte(char)
            if self._peek() == "-" and self.text[self.at + 1] != "]":
                self._take()
                found |= set(range(low, self._byte(self._take()) + 1))
            else:
                found.add(low)
        return self._folded(found)

    def _folded(self, found: set[int]) -> frozenset[int]:
        if self.fold:
            found |= {ord(chr(b).swapcase()) for b in found if chr(b).isascii() and chr(b).isalpha()}
        return frozenset(found)


class Automaton:
    """``table[state * classes + byte_class]`` is the next state, ``accepts[state]``
    the patterns (as bits) of which a match ends there, and ``resets[byte]`` tells
    whether the byte ends every match under way."""

    def __init__(self, patterns: list[tuple[str, bool]]):
        nfa = _Nfa()
        ends = [nfa.add(p, fold) for p, fold in patterns]
        final = {end: 1 << i for i, (_, end) in enumerate(ends)}

        def closed(states: set[int]) -> frozenset[int]:
            todo, seen = list(states), set(states)
            while todo:
                for s in nfa.free[todo.pop()]:
                    if s not in seen:
                        seen.add(s)
                        todo.append(s)
            return frozenset(s for s in seen if nfa.edges[s] or s in final)

        start = closed({first for first, _ in ends})
        sets = list({found for edges in nfa.edges for found, _ in edges})
        kinds: dict[tuple[bool, ...], int] = {}
        self.byte_class = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds))
                                    for b in range(256)], np.int32)
        sample = {k: b for b, k in enumerate(self.byte_class.tolist())}
        self.classes = len(kinds)

        numbers, todo, rows = {start: 0}, [start], []
        for states in todo:
            row = []
            for k in range(self.classes):
                moved = {to for s in states for found, to in nfa.edges[s] if sample[k] in found}
                after = closed(moved) | start
                if after not in numbers:
                    numbers[after] = len(numbers)
                    todo.append(after)
                row.append(numbers[after])
            rows.append(row)
        accepts = np.array([sum({final.get(s, 0) for s in states}) for states in todo], np.int64)
        self._minimise(np.array(rows, np.int64), accepts)
        returns = (self.table.reshape(-1, self.classes) == 0).all(axis=0)
        self.resets = returns[self.byte_class]

    def _minimise(self, rows: np.ndarray, accepts: np.ndarray) -> None:
        """Split states by what they accept, then by where they lead, until no
        split is left; the start keeps number 0."""
        group = np.unique(accepts, return_inverse=True)[1]
        while True:
            finer = np.unique(np.column_stack([group, group[rows]]), axis=0, return_inverse=True)[1].ravel()
            if finer.max() == group.max():
                break
            group = finer
        first = np.unique(group, return_index=True)[1]
        swap = np.arange(len(first))
        swap[[0, group[0]]] = swap[[group[0], 0]]
        self.table = np.empty((len(first), self.classes), np.int32)
        self.table[swap] = swap[group[rows[first]]]
        self.accepts = np.empty(len(first), np.int64)
        self.accepts[swap] = accepts[first]
        self.table = self.table.ravel()

    def scan(self, data: np.ndarray) -> np.ndarray:
        """For every byte the patterns of which a match ends there, as bits."""
        kinds = self.byte_class[data]
        cuts = np.flatnonzero(self.resets[data]) + 1
        wanted = np.linspace(0, len(data), min(LANES, len(data) // 64 + 1) + 1)[1:-1]
        later = np.searchsorted(cuts, wanted)
        starts = np.unique(np.concatenate([[0], cuts[later[later < len(cuts)]]]))
        starts = starts[starts < len(data)]
        sizes = np.diff(np.append(starts, len(data)))
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        state = np.zeros(len(starts), np.int32)
        states = np.zeros(len(data), np.int32)
        going = len(starts) - np.searchsorted(sizes[::-1], np.arange(sizes[0] if len(sizes) else 0), "right")
        for step, n in enumerate(going.tolist()):
            at = starts[:n] + step
            state = self.table[state[:n] * self.classes + kinds[at]]
            states[at] = state
        return self.accepts[states]
