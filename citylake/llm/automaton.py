"""Compiles several byte patterns into one minimal deterministic automaton, stored as transition arrays."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np

TOKEN = re.compile(r"\\x[0-9a-fA-F]{2}|\\.|\[(?:\\.|[^\]])+\]|\{\d+(?:,\d*)?\}|\(\?i:|.", re.S)


def byte_set(token: str, fold: bool) -> frozenset[int]:
    """The bytes that a literal, an escape or a class such as ``[A-Z_]`` stands for; ``fold`` adds the other case."""
    if token[0] == "[":
        inner = TOKEN.findall(token[1:-1])
        found: set[int] = set()
        while inner:
            low = min(byte_set(inner.pop(0), False))
            if len(inner) > 1 and inner[0] == "-":
                inner.pop(0)
                found.update(range(low, min(byte_set(inner.pop(0), False)) + 1))
            else:
                found.add(low)
    elif token[:2] == "\\x":
        found = {int(token[2:], 16)}
    else:
        found = {ord(token[-1])}
    if fold:
        found |= {ord(chr(b).swapcase()) for b in found if chr(b).isascii() and chr(b).isalpha()}
    return frozenset(found)


class Pattern:
    """Position automaton of one pattern: literals, classes, groups, ``|``, ``?``, ``*``, ``+``, ``{m,n}`` and ``(?i:...)``."""

    def __init__(self, source: str):
        self.edges: list[tuple[frozenset[int], int]] = []  # by state: bytes it reads, next state
        self.free: dict[int, list[int]] = {}  # moves that read nothing
        self.tokens = TOKEN.findall(source)
        self.start = self._state()
        self.end = self._choice(self.start, False)

    def _state(self) -> int:
        self.edges.append((frozenset(), -1))
        return len(self.edges) - 1

    def _link(self, a: int, b: int) -> None:
        self.free.setdefault(a, []).append(b)

    def _choice(self, start: int, fold: bool) -> int:
        end = self._state()
        while True:
            branch = self._state()
            self._link(start, branch)
            self._link(self._sequence(branch, fold), end)
            if not self.tokens or self.tokens.pop(0) == ")":
                return end

    def _sequence(self, at: int, fold: bool) -> int:
        while self.tokens and self.tokens[0] not in ("|", ")"):
            unit = self._unit()
            least, most = self._times()
            for k in range(least if most is None else most):
                after = self._build(at, unit, fold)
                if k >= least:
                    self._link(at, after)
                at = after
            if most is None:
                loop, after = self._state(), self._state()
                self._link(at, loop)
                self._link(self._build(loop, unit, fold), loop)
                self._link(loop, after)
                at = after
        return at

    def _unit(self) -> list[str]:
        """The tokens of the next literal, class or group."""
        depth, unit = 0, []
        while True:
            token = self.tokens.pop(0)
            unit.append(token)
            depth += (token in ("(", "(?i:")) - (token == ")")
            if depth == 0:
                return unit

    def _times(self) -> tuple[int, int | None]:
        after = self.tokens[0] if self.tokens else ""
        if after not in ("?", "*", "+") and not re.fullmatch(r"\{\d.*\}", after):
            return 1, 1
        self.tokens.pop(0)
        if after in ("?", "*", "+"):
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[after]
        low, comma, high = after[1:-1].partition(",")
        return int(low), int(high) if high else None if comma else int(low)

    def _build(self, at: int, unit: list[str], fold: bool) -> int:
        if len(unit) == 1:
            end = self._state()
            self.edges[at] = (byte_set(unit[0], fold), end)
            middle = self._state()  # a state reads one set of bytes only
            self._link(end, middle)
            return middle
        rest, self.tokens = self.tokens, unit[1:]
        inner = self._state()
        self._link(at, inner)
        end = self._choice(inner, fold or unit[0] == "(?i:")
        self.tokens = rest
        return end


class Automaton(NamedTuple):
    """``table[state + column[byte]]`` is the next state; states are stored as row offsets."""

    table: np.ndarray
    column: np.ndarray
    start: int
    found: np.ndarray  # by state: a bit for each pattern of which a match ends there
    resets: np.ndarray  # by byte: it leads back to the start from every state


def compile_patterns(sources: list[str]) -> Automaton:
    """Subset construction over all patterns at once, searching from every byte on, then minimisation."""
    patterns = [Pattern(s) for s in sources]

    def closure(states: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        found, todo = set(states), list(states)
        while todo:
            p, s = todo.pop()
            for t in patterns[p].free.get(s, []):
                if (p, t) not in found:
                    found.add((p, t))
                    todo.append((p, t))
        return frozenset((p, s) for p, s in found if patterns[p].edges[s][1] >= 0 or s == patterns[p].end)

    sets = sorted({e[0] for p in patterns for e in p.edges if e[1] >= 0}, key=sorted)
    kinds: dict[tuple[bool, ...], int] = {}
    column = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)])
    sample = [int(np.flatnonzero(column == k)[0]) for k in range(len(kinds))]

    begin = closure({(p, q.start) for p, q in enumerate(patterns)})
    number, order, moves = {begin: 0}, [begin], []
    for subset in order:
        row = []
        for byte in sample:
            after = closure({(p, patterns[p].edges[s][1]) for p, s in subset if byte in patterns[p].edges[s][0]}) | begin
            if after not in number:
                number[after] = len(number)
                order.append(after)
            row.append(number[after])
        moves.append(row)
    table = np.array(moves)
    ends = np.array([sum({1 << p for p, s in subset if s == patterns[p].end}) for subset in order])

    block = np.unique(ends, return_inverse=True)[1]
    while True:
        _, finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)
        if finer.max() == block.max():
            break
        block = finer.ravel()
    firsts = np.unique(block, return_index=True)[1]
    small, start, width = block[table[firsts]], int(block[0]), len(kinds)
    found = np.zeros(len(small) * width, np.uint32)
    found[np.arange(len(small)) * width] = ends[firsts]
    return Automaton((small * width).astype(np.int32).ravel(), column.astype(np.int32), start * width, found, (small == start).all(axis=0)[column])


def search_segments(automaton: Automaton, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every place where matches end: (segment, offset of the byte behind it, a bit for each pattern), by segment and offset.

    One pass over the bytes reads all segments side by side.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = starts[order], lengths[order]
    state = np.full(len(starts), automaton.start, np.int32)
    columns = automaton.column[data]
    alive = len(sizes) - np.searchsorted(sizes[::-1], np.arange(int(sizes[0]) if len(sizes) else 0), side="right")
    which, places, patterns = [order[:0]], [order[:0]], [automaton.found[:0]]
    for step, n in enumerate(alive.tolist()):
        state[:n] = automaton.table[state[:n] + columns[starts[:n] + step]]
        ended = automaton.found[state[:n]]
        here = np.flatnonzero(ended)
        if len(here):
            which.append(order[here])
            places.append(np.full(len(here), step + 1))
            patterns.append(ended[here])
    segment, place = np.concatenate(which), np.concatenate(places)
    by_place = np.lexsort((place, segment))
    return segment[by_place], place[by_place], np.concatenate(patterns)[by_place]
