"""Tests that regexes prone to catastrophic backtracking are detected before any text is read."""

import re
from functools import cache
from itertools import product

import pytest

from carecorpus.functions.regex import find_backtracking_risk, find_pattern_error
from carecorpus.lexicons import IDENTIFIER_PATTERNS, STRICT_IDENTIFIER_PATTERNS
from carecorpus.operators.audit import vet_patterns
from carecorpus.operators.redaction import RedactionRules
from carecorpus.plans.corpus import CorpusSettings, prepare_corpus
from carecorpus.queries import deidentification, deidentification_sql
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql

UNSAFE_PATTERNS = r"""
    (a+)+b (a*)*b (a|a)*b (a|aa)+b (a|A)+b (\w+\s?)*! (?:\d{1,3})+x (.*,){12}x (x+x+)+y (a+?)+?b
    (?<word>\p{L}+\h?)+! (?:[a-c&&[^b]]|c)+! (?=(a+)+b)a (?:\Q.\E|[.])+! (?:(?:a?|b?)c)+! (я+-?)+!
""".split()
SAFE_PATTERNS = r"""
    a+b (ab)+c (a|b)*c (a+b)+c (?:\d{3})+x (?:\d{1,3}\.)+x (?:a++)+b (?>a+)+b (?:a+)++b (a+){2}b
    (?:\w+\b\s*)+! (?:[a-c&&[^b]]|b)+! "(?:[^"\\]|\\.)*" (?:[0-9a-f]{32})+! \(a+\)+ [(a+)]+
    (?:\d+(?!\d)-?)+x (?i)(?:ab|ac)+ (?:\p{L}+\p{N})+ (a)\1+ (?:[\w-]+\.)+\w+ \Q(a+)+\E
""".split()


@pytest.mark.parametrize("pattern", UNSAFE_PATTERNS)
def test_reports_ambiguous_repetition(spark, pattern):
    assert find_pattern_error(spark, pattern) is None
    assert "several ways" in find_backtracking_risk(spark, pattern)


def test_safe_patterns_pass_validation(spark):
    for pattern in (
        *SAFE_PATTERNS,
        *IDENTIFIER_PATTERNS.values(),
        *STRICT_IDENTIFIER_PATTERNS.values(),
    ):
        assert (
            find_pattern_error(spark, pattern),
            find_backtracking_risk(spark, pattern),
        ) == (None, None)


def test_backtracking_risk_matches_brute_force_ambiguity_check(spark):
    fragments = "a", "b", "ab", "ba", "aab", "ab?", "a+b", "b{2}", "[ab]a"
    texts = [
        "".join(letters)
        for length in range(1, 8)
        for letters in product("ab", repeat=length)
    ]
    for branches in product(fragments, repeat=3):

        @cache
        def count_parses(text, branches=branches):
            candidates = product(range(1, len(text) + 1), branches)
            return (
                sum(
                    count_parses(text[n:])
                    for n, branch in candidates
                    if re.fullmatch(branch, text[:n])
                )
                or not text
            )

        is_ambiguous = any(count_parses(text) > 1 for text in texts)
        assert (
            bool(find_backtracking_risk(spark, f"(?:{'|'.join(branches)})+c"))
            == is_ambiguous
        ), branches


def test_unsafe_pattern_is_reported_and_never_executed(pairs_of, tmp_path):
    pairs = pairs_of([("s", 1, "a" * 100_000, "")])
    patterns = {"SLOW": "(a+)+b", "RUN": "a+"}
    expected_message = "The repeat (a+)+ can match 'AAA' in several ways"
    assert_rows_equal(
        vet_patterns(pairs, patterns),
        [
            ("SLOW", True, None, None, None, False, expected_message),
            ("RUN", True, 1, 1, 1, True, None),
        ],
    )
    with pytest.raises(ValueError, match="SLOW is unsafe"):
        prepare_corpus(
            pairs, str(tmp_path), None, CorpusSettings(rules=RedactionRules(patterns))
        )
    assert not any(tmp_path.iterdir())


def test_scans_stored_corpus_with_safe_patterns_only(spark, data_dir):
    statements = (
        deidentification_sql.PATTERN_COVERAGE,
        deidentification_sql.GROUPED_NUMBER_COVERAGE,
    )
    coverage_rows = [
        row
        for statement in statements
        for row in collect_sorted_rows(run_sql(statement, data_dir))
    ]
    assert_rows_equal(
        deidentification.vet_patterns(spark, data_dir).drop("problem"),
        [(*row, row[1] or None) for row in coverage_rows]
        + [("LOOSE_NUMBER", True, *[None] * 3, False)],
    )
