"""Secret scanning with one automaton for all rules.

The rules' regular expressions are compiled together: an automaton over sets
of positions by subset construction, made minimal, and stored as one array of
transitions.  It reads a text's bytes once, from the end to the start, and so
tells for every place which rules match from there; a second array per rule
then finds how far the longest match reaches.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from re import _constants as op
from re import _parser

from pyspark.sql import DataFrame

from coachlens.llm.shared import map_rows


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what it looks like and which matches count.

    Matches are leftmost, longest and do not overlap; ``keep`` must match a
    whole match for it to be reported.  ``pattern`` may use literals, classes,
    groups, alternatives and repeats.
    """

    kind: str
    pattern: str
    keep: str = ""
    any_case: bool = False


ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
#: The established kinds.  Runs of a single class are scanned with their least
#: length, which finds the same matches with fewer false starts.
BASE_RULES = (
    Rule("assign", ASSIGNED + r"[A-Za-z0-9+/_.=-]+", ASSIGNED + r"[A-Za-z0-9+/_.=-]{6,}", any_case=True),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Further kinds with an unmistakable start.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

Moves = list[tuple[frozenset[int] | None, int]]


class _Graph:
    """States joined by moves on a set of bytes, or on nothing (None)."""

    def __init__(self) -> None:
        self.moves: list[Moves] = []

    def state(self) -> int:
        self.moves.append([])
        return len(self.moves) - 1

    def add(self, tree: Iterable, start: int, any_case: bool, backwards: bool) -> int:
        """Append a parsed expression after ``start``; returns its last state."""
        for kind, value in (reversed(list(tree)) if backwards else tree):
            if kind in (op.LITERAL, op.IN):
                end = self.state()
                self.moves[start].append((_bytes(kind, value, any_case), end))
            elif kind is op.SUBPATTERN:
                end = self.add(value[3], start, any_case, backwards)
            elif kind is op.BRANCH:
                end = self.state()
                for choice in value[1]:
                    self.moves[self.add(choice, start, any_case, backwards)].append((None, end))
            elif kind is op.MAX_REPEAT:
                least, most, part = value
                end = start
                for _ in range(least):
                    end = self.add(part, end, any_case, backwards)
                if most is op.MAXREPEAT:
                    loop = self.state()
                    self.moves[end].append((None, loop))
                    self.moves[self.add(part, loop, any_case, backwards)].append((None, loop))
                    end = loop
                else:
                    last = self.state()
                    for _ in range(most - least):
                        self.moves[end].append((None, last))
                        end = self.add(part, end, any_case, backwards)
                    self.moves[end].append((None, last))
                    end = last
            else:
                raise ValueError(f"rules may not use {kind}")
            start = end
        return start

    def closed(self, states: Iterable[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for chars, end in self.moves[todo.pop()]:
                if chars is None and end not in found:
                    found.add(end)
                    todo.append(end)
        return frozenset(found)


def _bytes(kind: int, value: object, any_case: bool) -> frozenset[int]:
    parts = [(kind, value)] if kind is op.LITERAL else value
    chars = {c for part, v in parts for c in ([v] if part is op.LITERAL else range(v[0], v[1] + 1))}
    if max(chars) > 127:
        raise ValueError("rules may only use ASCII characters")
    if any_case:
        chars |= {ord(f(chr(c))) for c in chars for f in (str.lower, str.upper)}
    return frozenset(chars)


@dataclass
class Automaton:
    """``step[state + byte]`` is the next state; states are multiples of 256.

    States from ``first_final`` on accept; ``accepts`` says which rules.  No
    match can follow the state ``dead``, which is -1 if there is none.
    """

    step: list[int]
    start: int
    first_final: int
    accepts: dict[int, tuple[int, ...]]
    dead: int


def compile_rules(rules: Iterable[Rule], backwards: bool, anywhere: bool) -> Automaton:
    """One minimal automaton for all rules; ``anywhere`` lets a match begin at any byte."""
    graph = _Graph()
    first, ends = graph.state(), {}
    for number, rule in enumerate(rules):
        begin = graph.state()
        graph.moves[first].append((None, begin))
        ends[graph.add(_parser.parse(rule.pattern), begin, rule.any_case, backwards)] = number
    # Subset construction: each set of positions that some text leads to becomes a state.
    start = graph.closed([first])
    subsets, table = {start: 0}, []
    for subset in (queue := [start]):
        row = [set() for _ in range(256)]
        for state in subset:
            for chars, end in graph.moves[state]:
                for byte in chars or ():
                    row[byte].add(end)
        closed: dict[frozenset[int], int] = {}
        line = []
        for targets in map(frozenset, row):
            if targets not in closed:
                after = graph.closed([*targets, *([first] if anywhere else [])])
                if after not in subsets:
                    subsets[after] = len(subsets)
                    queue.append(after)
                closed[targets] = subsets[after]
            line.append(closed[targets])
        table.append(line)
    labels = [tuple(sorted(ends[s] for s in subset if s in ends)) for subset in queue]
    # Minimisation: split classes of states until equal ones move to equal ones.
    names: dict = {}
    group = [names.setdefault(label, len(names)) for label in labels]
    while True:
        names = {}
        finer = [names.setdefault((group[i], *(group[t] for t in line)), len(names)) for i, line in enumerate(table)]
        if len(names) == len(set(group)):
            break
        group = finer
    one_of = {g: i for i, g in enumerate(group)}
    order = sorted(one_of, key=lambda g: (bool(labels[one_of[g]]), g))
    place = {g: 256 * i for i, g in enumerate(order)}
    return Automaton([place[group[t]] for g in order for t in table[one_of[g]]], place[group[0]],
                     256 * sum(not labels[one_of[g]] for g in order),
                     {place[g]: labels[one_of[g]] for g in order if labels[one_of[g]]},
                     next((place[g] for g in order
                           if not labels[one_of[g]] and {group[t] for t in table[one_of[g]]} == {g}), -1))


class Scanner:
    """Finds the spans of all rules in a text."""

    def __init__(self, rules: Iterable[Rule]) -> None:
        self.rules = tuple(rules)
        self.starts = compile_rules(self.rules, backwards=True, anywhere=True)
        self.reaches = [compile_rules([rule], backwards=False, anywhere=False) for rule in self.rules]
        self.keep = [re.compile(rule.keep.encode(), re.I if rule.any_case else 0) if rule.keep else None
                     for rule in self.rules]

    def _reach(self, number: int, data: bytes, start: int) -> int:
        """Where the rule's longest match from ``start`` ends."""
        automaton = self.reaches[number]
        step, first_final, state, end = automaton.step, automaton.first_final, automaton.start, start
        for at in range(start, len(data)):
            state = step[state + data[at]]
            if state >= first_final:
                end = at + 1
            elif state == automaton.dead:
                break
        return end

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        """The spans as (kind, start, end) in code points, by start and then by rule."""
        data = text.encode()
        step, first_final, state = self.starts.step, self.starts.first_final, self.starts.start
        # Neighbouring bytes where the same matches may begin are one entry, as (first, end, state), last ones first.
        places, at, before = array("I"), len(data), -1
        for byte in reversed(data):
            at -= 1
            state = step[state + byte]
            if state >= first_final:
                if state == before:
                    places[-3] = at
                else:
                    places.extend((at, at + 1, state))
            before = state
        taken, found = [0] * len(self.rules), []
        for i in range(len(places) - 3, -1, -3):
            first, stop, state = places[i:i + 3]
            for number in self.starts.accepts[state]:
                at = max(first, taken[number])
                while at < stop:
                    end = taken[number] = self._reach(number, data, at)
                    if self.keep[number] is None or self.keep[number].fullmatch(data, at, end):
                        found.append((at, number, end))
                    at = max(end, at + 1)
        if not found:
            return []
        if len(data) != len(text):
            found = _code_points(data, found)
        return [(self.rules[number].kind, start, end) for start, number, end in sorted(found)]


def _code_points(data: bytes, found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Byte offsets as code-point offsets, reading the text once."""
    points, seen, count = {}, 0, 0
    for offset in sorted({o for start, _, end in found for o in (start, end)}):
        count += len(data[seen:offset].decode())
        points[offset], seen = count, offset
    return [(points[start], number, points[end]) for start, number, end in found]


def scan_secrets(docs: DataFrame, rules: Iterable[Rule] = BASE_RULES + MORE_RULES,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find the secrets of every whole text.

    Returns one row per input row: the id and ``spans``, an array of ``kind,
    start, end`` in code points, end exclusive.  Null text counts as empty.
    Kinds may overlap each other.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(Scanner(rules))

    def make() -> Callable:
        scan = scanner.value.scan
        return lambda key, text: (key, [{"kind": k, "start": s, "end": e} for k, s, e in scan(text or "")])

    kind = docs.schema[id_column].dataType.simpleString()
    return map_rows(docs.select(id_column, text_column), make,
                    f"`{id_column}` {kind}, spans array<struct<kind: string, start: long, end: long>>")
