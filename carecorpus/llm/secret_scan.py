"""Find and redact credentials using a single combined DFA for all rules.

The combined DFA scans every byte once, in reverse, to mark where each rule's matches start. The
per-rule DFAs run forwards only from those few positions to find where each match ends.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecorpus.functions.batches import cache_per_worker
from carecorpus.llm.automata import Automaton
from carecorpus.llm.blocks import Columns, add_columns
from carecorpus.llm.regex_automata import (
    BOUNDARY,
    DFA,
    build_fullmatch_dfa,
    build_match_start_dfa,
)
from carecorpus.llm.words import is_utf8_continuation, to_terminated_bytes


class SecretRule(NamedTuple):
    """A rule that reports leftmost-longest, non-overlapping matches of `pattern` as `kind`.

    If `condition` is set, a match is reported only if it also fully matches that regex. A rejected
    match still consumes its text. Prefer `condition` for length checks, because counted repetition
    inflates the combined DFA. For the same reason, put any optional suffix pattern in `sequel`.
    """

    kind: str
    pattern: str
    condition: str | None = None
    sequel: str = ""


_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]"""
)

_format_pem_boundary = "-----{} [A-Z ]*PRIVATE KEY( BLOCK)?-----".format
# A key extends to its END line regardless of indentation, quoting or escaping. If the END line is
# missing, match the header and base64 lines that follow the BEGIN line.
_COMPLETE_KEY_PATTERN = "(-{0,4}[^-])*" + _format_pem_boundary("END")
_TRUNCATED_KEY_PATTERN = (
    r"(((\r?\n|(\\+r)?\\+n)[ \t>]*)+([\w-]+: [\w,-]+|([A-Za-z0-9+/=]|\\/)+))*"
)

# Password and key assignments, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN + "+", _ASSIGNMENT_PATTERN + "{8,}"),
    SecretRule("access", "AKIA[A-Z0-9]+", ".{16,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

# The base rules plus published formats of common tokens, private keys, and passwords in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("github", "gh[pousr]_[A-Za-z0-9]+", ".{40,}"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]+", ".{15,}"),
    SecretRule("stripe", "[rs]k_live_[A-Za-z0-9]+", ".{24,}"),
    SecretRule("google", r"AIza[\w-]+", ".{39}"),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+"),
    SecretRule("url_password", r"://[\w.-]+:[^\s/:@]+@"),
    SecretRule(
        "private_key",
        _format_pem_boundary("BEGIN"),
        sequel=f"{_COMPLETE_KEY_PATTERN}|{_TRUNCATED_KEY_PATTERN}",
    ),
)


class SecretMatch(NamedTuple):
    """A detected secret. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Row operator: add a `secrets` column with the (kind, start, end) of each match in `text`.

    Matches are sorted by start offset, then by rule. Matches from different rules may overlap.
    Null or empty text yields an empty array.
    """
    get_scanner = _make_scanner_loader(rules)
    ddl = "secrets array<struct<kind: string, start: int, end: int>>"
    return add_columns(
        documents, "text", lambda texts: [get_scanner().scan(texts)], ddl
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Row operator: replace each secret in `text` with `placeholder`, merging overlapping matches.

    The set of columns is unchanged, and null text stays null.
    """
    get_scanner = _make_scanner_loader(rules)

    def redact(texts: pa.Array) -> Columns:
        scanned = zip(texts, get_scanner().scan(texts))
        return [
            [
                _redact_text(str(text), matches, placeholder) if matches else None
                for text, matches in scanned
            ]
        ]

    temp_col = "_" * (1 + max(map(len, documents.columns)))
    redacted_df = add_columns(documents, "text", redact, f"{temp_col} string")
    return redacted_df.withColumn("text", F.coalesce(temp_col, "text")).drop(temp_col)


def compile_rules(rules: Sequence[SecretRule]) -> "Scanner":
    """Compile the rules into a `Scanner`, rejecting any rule that matches the empty string."""
    if not rules:
        raise ValueError("There are no rules")
    combined_dfa = build_match_start_dfa([rule.pattern for rule in rules])
    if combined_dfa.accepts[0].any():
        raise ValueError("A rule matches the empty text")
    return Scanner(
        [rule.kind for rule in rules],
        Automaton(combined_dfa.transitions),
        combined_dfa.accepts,
        [Matcher(build_fullmatch_dfa(_build_full_pattern(rule))) for rule in rules],
        [
            Matcher(build_fullmatch_dfa(rule.condition)) if rule.condition else None
            for rule in rules
        ],
    )


@dataclass(frozen=True)
class Scanner:
    """Compiled rules: the combined DFA, the rules that start in each state, and their matchers."""

    kinds: list[str]
    combined: Automaton
    starting_rules: np.ndarray
    matchers: list["Matcher"]
    conditions: list["Matcher | None"]

    def scan(self, texts: pa.Array) -> list[list[SecretMatch]]:
        """Return the secrets found in each text."""
        data, offsets = to_terminated_bytes(texts)
        symbols = data.astype(np.uint16)
        symbols[offsets[1:] - 1] = BOUNDARY
        starts, rule_indices, ends = (
            np.array(sorted(self._matches(symbols)), np.int64).reshape(-1, 3).T
        )
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        byte_positions = np.array([offsets[text_indices], starts, ends])
        text_starts, starts, ends = byte_positions - np.flatnonzero(
            is_utf8_continuation(data)
        ).searchsorted(byte_positions)
        matches = np.column_stack(
            [text_indices, rule_indices, starts - text_starts, ends - text_starts]
        )
        secrets = [[] for _ in range(len(texts))]
        for text_idx, rule_idx, start, end in matches.tolist():
            secrets[text_idx].append(SecretMatch(self.kinds[rule_idx], start, end))
        return secrets

    def _matches(self, symbols: np.ndarray) -> Iterator[tuple[int, int, int]]:
        states = self.combined.run(symbols[::-1])[::-1]
        candidate_starts = np.flatnonzero(self.starting_rules.any(axis=1).take(states))
        view = memoryview(symbols)
        for rule_idx, (matcher, condition) in enumerate(
            zip(self.matchers, self.conditions)
        ):
            end = 0
            for start in candidate_starts[
                self.starting_rules[states[candidate_starts], rule_idx]
            ].tolist():
                if start >= end:
                    end = start + matcher.longest(view[start:])
                    if (
                        not condition
                        or condition.longest(view[start:end]) == end - start
                    ):
                        yield start, rule_idx, end


class Matcher:
    """An anchored DFA matcher for a single pattern."""

    def __init__(self, automaton: DFA):
        self._transitions = automaton.transitions.tolist()
        self._accepts = automaton.accepts[:, 0].tolist()
        # No pattern matches BOUNDARY, and a minimal DFA has only one dead state.
        self._dead = self._transitions[0][BOUNDARY]

    def longest(self, symbols: memoryview) -> int:
        """Return the length of the longest matching prefix of `symbols`."""
        state = match_length = 0
        for length, symbol in enumerate(symbols, 1):
            state = self._transitions[state][symbol]
            if state == self._dead:
                break
            if self._accepts[state]:
                match_length = length
        return match_length


def _build_full_pattern(rule: SecretRule) -> str:
    return f"({rule.pattern})({rule.sequel})?" if rule.sequel else rule.pattern


@lru_cache(maxsize=4)
def _get_scanner(rules: tuple[SecretRule, ...]) -> Scanner:
    return compile_rules(rules)


def _make_scanner_loader(rules: Sequence[SecretRule]) -> Callable[[], Scanner]:
    scanner = _get_scanner(tuple(rules))
    return cache_per_worker(lambda: scanner)


def _redact_text(text: str, secrets: list[SecretMatch], placeholder: str) -> str:
    parts, cursor = [], 0
    for _, start, end in secrets:
        if start >= cursor:
            parts += text[cursor:start], placeholder
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
