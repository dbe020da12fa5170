"""One deterministic automaton for many patterns, run over whole byte columns.

Patterns are compiled together: a nondeterministic automaton for all of them,
subset construction over classes of equivalent bytes, then minimisation into
one transition array.  After each byte, the state tells which patterns have a
match that ends there.  State 0 means that no match is under way.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

ALL = frozenset(range(256))
LANE_BYTES = 1024
_UNSEEN = -1


@dataclass(frozen=True)
class Automaton:
    """steps[state, classes[byte]] is the next state; hits[pattern, state] whether a match ends in it."""

    classes: np.ndarray
    steps: np.ndarray
    hits: np.ndarray

    def states(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The state after each byte; each text data[bounds[i]:bounds[i + 1]] starts in state 0.

        Texts are cut into lanes that advance together, one byte a step.  A
        lane starts by assuming state 0; where the lane before it ended in
        another state, it runs again until it meets the states already found.
        """
        lanes = -(-np.diff(bounds) // LANE_BYTES)
        text = np.repeat(np.arange(len(lanes)), lanes)
        place = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        starts = bounds[text] + place * LANE_BYTES
        ends = np.minimum(starts + LANE_BYTES, bounds[text + 1])
        found = np.full(len(data), _UNSEEN, np.int32)
        classes = self.classes[data]
        entry, todo = np.zeros(len(starts), np.int32), np.arange(len(starts))
        inner = np.flatnonzero(place)
        while len(todo):
            self._run(classes, found, starts[todo], ends[todo], entry[todo])
            due = found[starts[inner] - 1]
            todo = inner[due != entry[inner]]
            entry[inner] = due
        return found

    def _run(self, classes: np.ndarray, found: np.ndarray, at: np.ndarray, ends: np.ndarray, state: np.ndarray) -> None:
        while len(at):
            state = self.steps[state, classes[at]]
            live = found[at] != state
            found[at] = state
            at = at + 1
            live &= at < ends
            if not live.all():
                at, ends, state = at[live], ends[live], state[live]


class _Patterns:
    """Builds the nondeterministic automaton: `moves` on a set of bytes and `free` moves between states."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, pattern: str, ignore_case: bool) -> tuple[int, int]:
        """First and last state of a pattern of literals, [sets], (groups), |, ?, * and +."""
        self.rest, self.ignore_case = list(pattern), ignore_case
        ends = self._choice()
        if self.rest:
            raise ValueError(f"unbalanced ) in {pattern!r}")
        return ends

    def _choice(self) -> tuple[int, int]:
        first, last = self.state(), self.state()
        while True:
            a, b = self._sequence()
            self.free[first].append(a)
            self.free[b].append(last)
            if self.rest[:1] != ["|"]:
                return first, last
            self.rest.pop(0)

    def _sequence(self) -> tuple[int, int]:
        first = last = self.state()
        while self.rest and self.rest[0] not in "|)":
            a, b = self._item()
            if self.rest and self.rest[0] in "?*+":
                sign = self.rest.pop(0)
                start, end = self.state(), self.state()
                self.free[start] += [a, end] if sign in "?*" else [a]
                self.free[b] += [a, end] if sign in "*+" else [end]
                a, b = start, end
            self.free[last].append(a)
            last = b
        return first, last

    def _item(self) -> tuple[int, int]:
        sign = self.rest.pop(0)
        if sign == "(":
            ends = self._choice()
            if self.rest[:1] != [")"]:
                raise ValueError("unbalanced ( in a pattern")
            self.rest.pop(0)
            return ends
        wanted = self._set() if sign == "[" else ALL - {10} if sign == "." else frozenset({self._byte(sign)})
        if self.ignore_case:
            wanted |= {x for b in wanted if chr(b).isascii() for x in map(ord, (chr(b).lower(), chr(b).upper()))}
        first, last = self.state(), self.state()
        self.moves[first].append((wanted, last))
        return first, last

    def _byte(self, sign: str) -> int:
        if sign == "\\":
            sign = self.rest.pop(0)
            if sign == "x":
                return int(self.rest.pop(0) + self.rest.pop(0), 16)
            if sign.isalnum():
                raise ValueError(f"\\{sign} is not supported")
        if ord(sign) > 127:
            raise ValueError("patterns are ASCII")
        return ord(sign)

    def _set(self) -> frozenset[int]:
        inverted = self.rest[:1] == ["^"]
        del self.rest[:inverted]
        found: set[int] = set()
        while (sign := self.rest.pop(0)) != "]":
            low = high = self._byte(sign)
            if self.rest[0] == "-" and self.rest[1] != "]":
                self.rest.pop(0)
                high = self._byte(self.rest.pop(0))
            found |= set(range(low, high + 1))
        return ALL - found if inverted else frozenset(found)

    def reach(self, states: Iterable[int]) -> frozenset[int]:
        """The states and all that free moves lead to."""
        found = set(states)
        todo = list(found)
        while todo:
            for x in self.free[todo.pop()]:
                if x not in found:
                    found.add(x)
                    todo.append(x)
        return frozenset(found)


def compile_patterns(patterns: Iterable[tuple[str, bool]]) -> Automaton:
    """An automaton for (pattern, ignore case) pairs that finds matches anywhere in a text."""
    net = _Patterns()
    ends = [net.add(*pattern) for pattern in patterns]
    sets = sorted({wanted for moves in net.moves for wanted, _ in moves}, key=sorted)
    kinds: dict[tuple[bool, ...], int] = {}
    classes = np.array([kinds.setdefault(tuple(b in wanted for wanted in sets), len(kinds)) for b in range(256)], np.int32)
    sample = [int(np.flatnonzero(classes == kind)[0]) for kind in range(len(kinds))]

    start = net.reach(first for first, _ in ends)
    number, todo, steps = {start: 0}, [start], []
    for states in todo:
        row = []
        for byte in sample:
            to = net.reach({t for s in states for wanted, t in net.moves[s] if byte in wanted}) | start
            if to not in number:
                number[to] = len(number)
                todo.append(to)
            row.append(number[to])
        steps.append(row)
    hits = np.array([[last in states for states in todo] for _, last in ends])
    return _minimal(classes, np.array(steps), hits)


def _minimal(classes: np.ndarray, steps: np.ndarray, hits: np.ndarray) -> Automaton:
    """Merge states that no input tells apart: split groups by hits, then by the groups they lead to."""
    _, group = np.unique(hits, axis=1, return_inverse=True)
    while True:
        _, first, finer = np.unique(np.column_stack([group.ravel(), group.ravel()[steps]]), axis=0, return_index=True, return_inverse=True)
        if len(first) == group.max() + 1:
            break
        group = finer
    order = np.argsort(first)  # the group of the start state comes first
    rank = np.argsort(order)
    finer = rank[finer.ravel()]
    return Automaton(classes, finer[steps[first[order]]].astype(np.int32), hits[:, first[order]])
