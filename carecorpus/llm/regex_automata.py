"""Compile byte-level regular expressions into a single minimal deterministic automaton (DFA).

Patterns must be ASCII and use Python syntax. Literals, character classes, groups, alternation,
greedy quantifiers and the `i` and `s` flags are supported. Anchors, lookarounds, lazy quantifiers
and backreferences are rejected.
"""

import re
from collections.abc import Iterable, Sequence
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

MAX_STATES = 50_000
# Sentinel symbol outside the byte range that separates texts; no pattern matches it.
BOUNDARY = 256

_ALL_BYTES = frozenset(range(256))
_CATEGORIES = {
    syntax.CATEGORY_DIGIT: rb"\d",
    syntax.CATEGORY_NOT_DIGIT: rb"\D",
    syntax.CATEGORY_SPACE: rb"\s",
    syntax.CATEGORY_NOT_SPACE: rb"\S",
    syntax.CATEGORY_WORD: rb"\w",
    syntax.CATEGORY_NOT_WORD: rb"\W",
}


class DFA(NamedTuple):
    """A deterministic finite automaton with start state 0.

    `transitions` is indexed by (state, symbol) and `accepts` by (state, pattern).
    """

    transitions: np.ndarray
    accepts: np.ndarray


def build_fullmatch_dfa(pattern: str) -> DFA:
    """Build a DFA that accepts exactly the strings that fully match the pattern."""
    return _minimise_dfa(
        _ThompsonNFA([pattern], backwards=False).determinise(restart=False)
    )


def build_match_start_dfa(patterns: Sequence[str]) -> DFA:
    """Build a DFA that scans text backwards and accepts a pattern wherever a match of it starts."""
    return _minimise_dfa(
        _ThompsonNFA(patterns, backwards=True).determinise(restart=True)
    )


class _ThompsonNFA:
    """An NFA built from a list of patterns by Thompson's construction (Thompson, 1968)."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        self._backwards = backwards
        self._free_moves: list[list[int]] = [[]]
        self._byte_moves: dict[int, tuple[frozenset[int], int]] = {}
        parsed = [syntax.parse(pattern.encode("ascii")) for pattern in patterns]
        self._finals = [
            self._sequence(tree, self._after(0), tree.state.flags) for tree in parsed
        ]

    def determinise(self, restart: bool) -> DFA:
        """Convert to a DFA by subset construction. With `restart`, matches may start anywhere."""
        byte_sets = list({byte_set for byte_set, _ in self._byte_moves.values()})
        membership = [
            [symbol in byte_set for byte_set in byte_sets]
            for symbol in range(BOUNDARY + 1)
        ]
        _, representatives, symbol_classes = np.unique(membership, True, True, axis=0)
        subsets = [self._closure([0])]
        state_ids = {subsets[0]: 0}
        rows = []
        while len(rows) < len(subsets):
            transitions = [
                self._byte_moves[s] for s in subsets[len(rows)] if s in self._byte_moves
            ]
            rows.append([])
            for symbol in representatives.tolist():
                next_states = [
                    target for byte_set, target in transitions if symbol in byte_set
                ]
                subset = self._closure([0, *next_states] if restart else next_states)
                if subset not in state_ids:
                    state_ids[subset] = len(subsets)
                    subsets.append(subset)
                rows[-1].append(state_ids[subset])
            if len(subsets) > MAX_STATES:
                raise ValueError(f"The patterns need more than {MAX_STATES:,} states")
        accepts = [[final in subset for final in self._finals] for subset in subsets]
        return DFA(np.array(rows)[:, symbol_classes.ravel()], np.array(accepts, bool))

    def _after(self, *states: int) -> int:
        """Add and return a new state with an epsilon transition from each of `states`."""
        for state in states:
            self._free_moves[state].append(len(self._free_moves))
        self._free_moves.append([])
        return len(self._free_moves) - 1

    def _sequence(self, items: Sequence, state: int, flags: int) -> int:
        for opcode, argument in reversed(items) if self._backwards else items:
            state = self._item(opcode, argument, self._after(state), flags)
        return state

    def _item(self, opcode: int, argument, entry: int, flags: int) -> int:
        if opcode is syntax.SUBPATTERN:
            _, add_flags, del_flags, items = argument
            return self._sequence(items, entry, (flags | add_flags) & ~del_flags)
        if opcode is syntax.BRANCH:
            return self._after(
                *(self._sequence(items, entry, flags) for items in argument[1])
            )
        if opcode is syntax.MAX_REPEAT:
            return self._repeat(*argument, entry, flags)
        self._byte_moves[entry] = _to_byte_set(opcode, argument, flags), self._after()
        return self._byte_moves[entry][1]

    def _repeat(
        self, min_count: int, max_count: int, items: Sequence, state: int, flags: int
    ) -> int:
        for _ in range(min_count):
            state = self._sequence(items, state, flags)
        exit_states = [self._after(state)]
        if max_count is syntax.MAXREPEAT:
            self._free_moves[self._sequence(items, exit_states[0], flags)].append(
                exit_states[0]
            )
        else:
            for _ in range(max_count - min_count):
                exit_states.append(self._sequence(items, exit_states[-1], flags))
        return self._after(*exit_states)

    def _closure(self, states: Iterable[int]) -> frozenset[int]:
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self._free_moves[state]
        return frozenset(visited)


def _to_byte_set(opcode: int, argument, flags: int) -> frozenset[int]:
    if opcode is syntax.ANY:
        return _ALL_BYTES if flags & re.DOTALL else _ALL_BYTES - {ord("\n")}
    if opcode is syntax.CATEGORY:
        return frozenset(b"".join(re.findall(_CATEGORIES[argument], bytes(range(256)))))
    if opcode is syntax.NOT_LITERAL:
        return _ALL_BYTES - _to_byte_set(syntax.LITERAL, argument, flags)
    if opcode is syntax.IN:
        negated = argument[0][0] is syntax.NEGATE
        members = frozenset().union(
            *(_to_byte_set(*item, flags) for item in argument[negated:])
        )
        return _ALL_BYTES - members if negated else members
    if opcode is syntax.LITERAL or opcode is syntax.RANGE:
        first, last = argument if opcode is syntax.RANGE else (argument, argument)
        members = bytes(range(first, last + 1))
        return frozenset(
            members + members.swapcase() if flags & re.IGNORECASE else members
        )
    raise ValueError(f"{opcode} is not supported in a pattern")


def _minimise_dfa(dfa: DFA) -> DFA:
    """Merge equivalent states by partition refinement (Moore, 1956)."""
    distinct_columns = np.unique(dfa.transitions, axis=1)
    block_ids = _factorize_rows(dfa.accepts)
    while True:
        refined_ids = _factorize_rows(
            np.column_stack([block_ids, block_ids[distinct_columns]])
        )
        if refined_ids.max() == block_ids.max():
            break
        block_ids = refined_ids
    representatives = np.unique(block_ids, return_index=True)[1]
    return DFA(
        block_ids[dfa.transitions[representatives]], dfa.accepts[representatives]
    )


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Assign an ID to each distinct row in order of first appearance, so the first row gets 0."""
    row_ids = {}
    return np.array(
        [row_ids.setdefault(row.tobytes(), len(row_ids)) for row in rows], np.int32
    )
