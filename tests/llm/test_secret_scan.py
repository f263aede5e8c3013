"""Tests for secret scanning, using Python's `re` as the reference. All credentials are fake."""

import re
from hashlib import sha256

import pyarrow as pa
import pytest

from carecorpus.llm import queries
from carecorpus.llm.regex_automata import build_fullmatch_dfa
from carecorpus.llm.secret_scan import (
    BASE_RULES,
    SecretRule,
    compile_rules,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_is_row_operator,
    prose,
    read_column_by_doc_id,
)
from tests.support import assert_rows_equal, random_texts, collect_sorted_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
TEXT_FRAGMENTS = [
    "password",
    "PassWd",
    "secret",
    "token=",
    "API_KEY",
    "apikey:",
    "ſecret",
    "=",
    ":",
    " ",
    '"',
    "'",
    "AKIA",
    "XY12ZW",
    "0123456789abcdef",
    "0123456789abcdef",
    "abc",
    "-",
    "é",
    "😀",
    "\n",
]


def plain_secrets(text):
    secrets = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def test_spans_match_python_regex(documents_of):
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(TEXT_FRAGMENTS, 6_000, 12),
        "token=secret: abcdefghij",
    ]
    texts += ["a" * 100_000, f"{prose(300_000, 0)} é token{' ' * 999}= 12345678"]
    rows = sorted(find_secrets(documents_of(texts), BASE_RULES).drop("text").collect())
    assert [list(map(tuple, row.secrets)) for row in rows] == list(
        map(plain_secrets, texts)
    )
    assert {secret.kind for row in rows for secret in row.secrets} == {
        "assign",
        "access",
        "hex",
    }


def test_custom_rules_return_leftmost_longest_matches():
    patterns = [
        "a|ab|abc",
        "(ab)*c",
        r"[^a\s]{2,3}",
        "(?i:B)+.?a",
        "(a*b?)*c{2}",
        r"(?s)c.\S",
    ]
    texts = random_texts("aabbcB \n", 400, 14)

    def find_matches_brute_force(text, pattern):
        spans = [(a, b) for a in range(len(text)) for b in range(len(text), a, -1)]
        end = 0
        for span in spans:
            if span[0] >= end and re.fullmatch(pattern, text[slice(*span)]):
                end = span[1]
                yield pattern, *span

    actual = compile_rules([SecretRule(p, p) for p in patterns]).scan(pa.array(texts))
    expected = [
        {
            span
            for pattern in patterns
            for span in find_matches_brute_force(text, pattern)
        }
        for text in texts
    ]
    assert list(map(set, actual)) == expected


def test_automata_are_minimal():
    assert len(build_fullmatch_dfa("(a|b)*abb").transitions) == 5
    assert len(build_fullmatch_dfa("aa*|a+a|a").transitions) == 3


@pytest.mark.parametrize("pattern", [r"\bkey", "a+?", r"(a)\1", "a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError, match="not supported|empty text"):
        compile_rules([SecretRule("rule", pattern)])


def test_extended_rules_detect_their_credential_formats(documents_of):
    examples = {
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "0-" * 6,
        "stripe": "sk_live_" + "X" * 24,
        "google": "AIza" + "X" * 35,
        "jwt": "eyJxx.eyJyy.zz",
        "url_password": "://user:madeup@",
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nXXXX\nYY==",
    }
    texts = [f"é ghp_short {example} end" for example in examples.values()]
    assert collect_sorted_rows(
        find_secrets(documents_of(texts)).selectExpr("doc_id", "inline(secrets)")
    ) == [
        (doc_id, kind, 12, 12 + len(example))
        for doc_id, (kind, example) in enumerate(examples.items())
    ]


@pytest.mark.parametrize(
    "end", [["-----END RSA PRIVATE KEY-----"], []], ids=["whole", "cut off"]
)
def test_redacts_entire_private_key_body(documents_of, end):
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", ""]
    keys = [
        line_break.join(
            ["-----BEGIN RSA PRIVATE KEY-----", *header_lines, "MADE+UP/", "XY==", *end]
        )
        for line_break in ("\n", "\r\n", "\n    ", "\n> ", "\\n", "\\\\r\\\\n")
        for header_lines in ([], headers)
    ]
    redacted_df = redact_secrets(
        documents_of([f'a: "{key}", b: "{key}".' for key in keys])
    )
    assert set(collect_sorted_rows(redacted_df, "text")) == {
        ('a: "[SECRET]", b: "[SECRET]".',)
    }


def test_redaction_replaces_overlapping_secrets_once(table, documents_of):
    texts = [f"😀 token = '{'ab' * 20}' and AKIA{'X' * 16}.", "clean", None]
    expected = ["😀 [SECRET]' and [SECRET].", "clean", None]
    assert_rows_equal(redact_secrets(documents_of(texts)), list(enumerate(expected)))
    assert_is_row_operator(table, redact_secrets)
    assert_is_row_operator(table, find_secrets)


def test_stored_document_spans_match_reference(spark, data_dir):
    def build_expected_row(doc_id, text):
        secrets = plain_secrets(text)
        spans = ",".join(":".join(map(str, secret)) for secret in secrets)
        counts = [
            sum(secret[0] == kind for secret in secrets) for kind, *_ in REFERENCE_RULES
        ]
        return doc_id, *counts, sha256(spans.encode()).hexdigest(), spans

    texts = read_column_by_doc_id(data_dir, "documents", "text")
    assert_rows_equal(
        queries.secret_spans(spark, data_dir),
        [build_expected_row(*item) for item in texts.items()],
    )
