"""Tests for de-identification. All names, addresses and numbers are synthetic."""

import random
import re
import time
from dataclasses import replace

import pytest

from carecorpus.constants import TEXT_FIELDS
from carecorpus.functions.identifiers import find_identifiers
from carecorpus.lexicons import (
    CLINICAL_LABELS,
    IDENTIFIER_PATTERNS,
    STRICT_IDENTIFIER_PATTERNS,
)
from carecorpus.operators import audit, redaction
from carecorpus.operators.mentions import attach_mentions, build_mention_windows
from carecorpus.operators.redaction import (
    DEFAULT_RULES,
    STRICT_RULES,
    RedactionRules,
    deidentify,
)
from carecorpus.queries import deidentification
from carecorpus.sources.tables import Tables
from tests.support import (
    assert_rows_equal,
    random_texts,
    collect_sorted_rows,
    evaluate_expression,
)

IDENTIFIER_FRAGMENTS = [
    "555",
    "1234",
    "45",
    "1",
    "５５５",
    "٣",
    "-",
    "-",
    ".",
    "/",
    " ",
    " ",
    "\xa0",
    "\n",
    "(555)",
    "@",
    "a.co",
    "name",
    "Patient",
    "ID",
    "İd",
    "case",
    "number",
    "MRN",
    "medical record",
    "chart",
    "#",
    ":",
    "_",
    "é",
    "é",
    "²",
    "😀",
    "𝒜",
    "x" * 45,
    "555-123-4567",
    "10.0.0.1",
    "3/30/2011",
]


@pytest.fixture
def with_mentions(table, pairs_of):
    """Build pairs with `entities` from questions and (start, end, label, context) mentions."""

    def build(tagged_texts):
        pairs = pairs_of(
            [("s", row_id, text, None) for row_id, (text, _) in enumerate(tagged_texts)]
        )
        mention_rows = [
            (row_id, *tag)
            for row_id, (_, tags) in enumerate(tagged_texts)
            for tag in tags
        ]
        mentions = table(
            [
                (mention_id, "s", "question", *row)
                for mention_id, row in enumerate(mention_rows)
            ],
            "mention_id bigint, source string, field string, row_id bigint, start_char int,"
            " end_char int, label string, context string",
        )
        return attach_mentions(pairs, mentions)

    return build


def questions(redacted):
    return [
        question for _, question in collect_sorted_rows(redacted, "row_id", "question")
    ]


@pytest.mark.parametrize("patterns", [IDENTIFIER_PATTERNS, STRICT_IDENTIFIER_PATTERNS])
def test_identifier_spans_match_python_regex(spark, patterns):
    texts = random_texts(IDENTIFIER_FRAGMENTS, count=4000, longest=16)
    texts += random_texts(["1234", "555", "12", "-", ".", " "], count=2000, longest=12)
    texts += random_texts(["a", "b.c", ".", "-", "@", " ", "𝒜"], count=3000, longest=14)
    texts += ["a@b.c-d@e.f", "..a@b.c.-@d.e", "a@b@c.d"]
    expected = [
        {
            (*match.span(), label)
            for label, pattern in patterns.items()
            for match in re.finditer(f"(?i){pattern}", text)
        }
        for text in texts
    ]
    actual = evaluate_expression(spark, find_identifiers("text", patterns), texts)
    assert [
        {(s.start_char, s.end_char, s.label) for s in spans} for spans in actual
    ] == expected
    assert {label for spans in expected for _, _, label in spans} == set(patterns)


def test_long_non_matching_text_is_scanned_in_linear_time(pairs_of):
    filler = "a." * 500_000
    start_time = time.perf_counter()
    redacted = deidentify(
        pairs_of([("s", 1, f"{filler} @ x@y.zz {'-' * 500_000}@", None)])
    )
    assert questions(redacted) == [f"{filler} @ [EMAIL] {'-' * 500_000}@"]
    assert time.perf_counter() - start_time < 60


def test_strict_merged_span_uses_label_of_first_pattern_match(with_mentions):
    text = "Kim Lee 555-123-4567 Ann"
    cases = {
        (0, 11): "[PHONE] Ann",
        (0, 8): "[ANONYMIZED][PHONE] Ann",
        (8, 20): "Kim Lee [PHONE] Ann",
        (19, 24): "Kim Lee [PHONE]",
    }
    tagged = with_mentions([(text, [(*span, "PERSON", "personal")]) for span in cases])
    assert questions(deidentify(tagged, STRICT_RULES)) == list(cases.values())


def test_strict_redaction_removes_every_match_and_redacted_mention(spark, data_dir):
    tables = Tables(spark, data_dir)
    never_matching_patterns = dict.fromkeys(STRICT_IDENTIFIER_PATTERNS, "(?!)")
    mention_only_rules = RedactionRules(
        never_matching_patterns, tables.policy().protected
    )
    tagged = tables.pairs().transform(deidentification.load_stored_entities(tables))

    def redact_text(text, mentions):
        spans = [
            (s.start_char, -s.end_char, 0, s.placeholder)
            for s in mentions
            if s.placeholder
        ]
        for pattern_index, (label, pattern) in enumerate(
            STRICT_IDENTIFIER_PATTERNS.items(), 1
        ):
            matches = re.finditer(f"(?i){pattern}", text or "")
            spans += [
                (match.start(), -match.end(), pattern_index, f"[{label}]")
                for match in matches
            ]
        regions = []
        for start, negated_end, pattern_index, placeholder in sorted(spans):
            if not regions or start >= regions[-1][1]:
                regions.append([start, 0, placeholder, pattern_index])
            regions[-1][1] = max(regions[-1][1], -negated_end)
            if pattern_index and not regions[-1][3]:
                regions[-1][2:] = placeholder, pattern_index
        for start, end, placeholder, _ in reversed(regions):
            text = text[:start] + placeholder + text[end:]
        return text, len(regions)

    expected = []
    for row in redaction.plan_redactions(tagged, mention_only_rules).collect():
        results = [
            redact_text(row[field], (row.spans or {}).get(field, []))
            for field in TEXT_FIELDS
        ]
        texts, counts = zip(*results)
        expected.append((row.source, row.row_id, *texts, sum(counts)))
    assert_rows_equal(
        deidentification.deidentify_pairs_strict(spark, data_dir), expected
    )


def test_default_and_strict_redaction(pairs_of):
    cases = [
        ("Test email@example.com", "Test [EMAIL]", "Test [EMAIL]"),
        ("phone (555) 123-4567", "phone (555) 123-4567", "phone [PHONE]"),
        (
            "Patient ID: 12345 @username",
            "[PATIENT_ID] @username",
            "[PATIENT_ID] [USERNAME]",
        ),
        ("case 123-45-6789", "[PATIENT_ID]-45-6789", "[PATIENT_ID]"),
        ("20892-3655", "[SSN]", "20892-3655"),
        ("ml@example.com", "ml@example.com", "[EMAIL]"),
        (
            "😀 a@b.co 😀 MRN: 98",
            "😀 [EMAIL] 😀 [MEDICAL_RECORD]",
            "😀 [EMAIL] 😀 [MEDICAL_RECORD]",
        ),
        ("", "", ""),
        (None, None, None),
    ]
    pairs = pairs_of(
        [("s", row_id, case[0], None) for row_id, case in enumerate(cases)]
    )
    assert questions(deidentify(pairs)) == [case[1] for case in cases]
    assert questions(deidentify(pairs, STRICT_RULES)) == [case[2] for case in cases]


def test_long_text_is_fully_redacted(pairs_of):
    filler = "x" * 100_000 + " case" + " " * 100_000 + "of 1234567"
    pairs = pairs_of([("s", 1, "é 555-123-4567 " * 3000, f"{filler} a@b.co")])
    assert_rows_equal(
        deidentify(pairs), [("s", 1, "é [PHONE] " * 3000, f"{filler} [EMAIL]", 3001)]
    )


def test_deidentify_supports_custom_patterns_and_columns(table):
    rules = RedactionRules({"SSN": r"\bbadge (\w)\1\b"})
    notes = table([("Badge ÉÉ, badge ab",)], "note string")
    assert_rows_equal(deidentify(notes, rules, ["note"]), [("[SSN], badge ab", 1)])


def test_early_mention_pruning_preserves_resolved_spans(with_mentions):
    rng, text = random.Random(1), "abcdefghijkl"
    labels = ["PERSON", "ORG", "GPE", *CLINICAL_LABELS]

    def make_random_tag():
        start = rng.randint(-1, 12)
        return start, start + rng.randint(0, 5), rng.choice(labels), "neutral"

    sizes = rng.choices([3, 8, 20, 200], k=300)
    tagged_texts = [(text, [make_random_tag() for _ in range(size)]) for size in sizes]
    expected, first_id = [], 0
    for row_id, (_, tags) in enumerate(tagged_texts):
        valid_spans = [
            (start, -end, mention_id, label)
            for mention_id, (start, end, label, _) in enumerate(tags, first_id)
            if 0 <= start < end <= len(text)
        ]
        first_id += len(tags)
        selected_ids, current_end = {}, 0
        for start, negated_end, mention_id, label in sorted(valid_spans):
            if start >= current_end or label in CLINICAL_LABELS:
                selected_ids[len(selected_ids) + (start >= current_end)] = mention_id
                current_end = -negated_end
        expected += [(row_id, mention_id) for mention_id in selected_ids.values()]

    tagged = with_mentions(tagged_texts)
    resolved_spans = redaction.explode_spans(redaction.resolve_spans(tagged), "spans")
    assert_rows_equal(resolved_spans.select("row_id", "mention_id"), expected)
    assert tagged.selectExpr("max(size(entities.question))").first()[0] <= len(text)


def test_entities_are_redacted_by_label_and_context(with_mentions, policy):
    cases = [
        ("Prozac", "PERSON", "personal", "", False),
        ("user42", "PERSON", "personal", "", False),
        ("Jordan", "PERSON", "medical", "", False),
        ("Jordan", "PERSON", "medical", " is My Friend", True),
        ("Jordan", "PERSON", "medical", " " * 200 + "my friend", False),
        ("Jordan", "NAME", "neutral", "", True),
        ("Al", "PERSON", "neutral", "", False),
        ("Al", "PERSON", "personal", "", True),
        ("NIH", "ORG", "neutral", "", False),
        ("Acme Clinic", "ORG", "medical", "", False),
        ("Acme Clinic", "ORG", "neutral", "", True),
        ("Boston", "GPE", "medical", "", False),
        ("Boston", "GPE", "neutral", "", True),
        ("Springfield", "CITY", "personal", " hospital", False),
        ("Widget", "PRODUCT", "medical", "", False),
        ("Widget", "PRODUCT", "neutral", "", True),
        ("Widget disease", "PRODUCT", "neutral", "", False),
        ("twelve", "CARDINAL", "personal", "", False),
    ]
    tagged = with_mentions(
        [
            (name + suffix, [(0, len(name), label, context)])
            for name, label, context, suffix, _ in cases
        ]
    )
    assert questions(
        deidentify(tagged, replace(DEFAULT_RULES, protected=policy.protected))
    ) == [
        ("[ANONYMIZED]" if is_redacted else name) + suffix
        for name, _, _, suffix, is_redacted in cases
    ]


def test_strict_rules_redact_identifiers_overlapping_entities(with_mentions):
    tagged = with_mentions(
        [
            ("flu.jo@x.co", [(0, 3, "DISEASE", "medical")]),
            ("Jo Lee lee@x.co", [(0, 10, "PERSON", "personal")]),
            ("ml@x.co", []),
        ]
    )
    assert questions(deidentify(tagged)) == [
        "flu.jo@x.co",
        "[ANONYMIZED]@x.co",
        "ml@x.co",
    ]
    assert questions(deidentify(tagged, STRICT_RULES)) == ["[EMAIL]"] * 3
    exposed = audit.find_exposed_identifiers(redaction.plan_redactions(tagged))
    assert_rows_equal(
        exposed.select("row_id", "exposed_chars", "reason"),
        [(0, 11, "overlapped"), (1, 5, "overlapped"), (2, 7, "shielded")],
    )
    assert audit.find_exposed_identifiers(
        redaction.plan_redactions(tagged, STRICT_RULES)
    ).isEmpty()


def test_windows_are_clipped_and_invalid_mentions_dropped(table, pairs_of):
    mentions = table(
        [
            ("s", 1, "question", 1, 2),
            ("s", 1, "question", 4, 6),
            ("s", 1, "question", 4, 7),
            ("s", 1, "question", 3, 3),
            ("s", 1, "answer", 0, 1),
            ("s", 2, "question", 0, 1),
            ("s", 1, "question", -(2**31), 2**31 - 1),
        ],
        "source string, row_id bigint, field string, start_char int, end_char int",
    )
    windows = build_mention_windows(
        mentions, pairs_of([("s", 1, "😀bcdef", None)]), radius=2
    )
    assert_rows_equal(
        windows.select("span_text", "window_start", "window_text"),
        [("b", 0, "😀bcd"), ("ef", 2, "cdef")],
    )


def test_long_text_windows_match_python_slices(table, pairs_of):
    text = "".join(random.Random(2).choices("ab é😀\n", k=6144))
    starts = [*range(0, len(text) - 3, 97), *range(2040, 2056), len(text) - 3]
    mentions = table(
        [("s", 1, "answer", start, start + 3) for start in starts],
        "source string, row_id bigint, field string, start_char int, end_char int",
    )
    windows = build_mention_windows(mentions, pairs_of([("s", 1, None, text)]))
    assert_rows_equal(
        windows.select("span_text", "window_text"),
        [
            (text[start : start + 3], text[max(start - 200, 0) : start + 203])
            for start in starts
        ],
    )


def test_coverage_reports_invalid_patterns(pairs_of):
    pairs = pairs_of([("s", 1, "7 8", "9"), ("s", 2, None, "6"), ("s", 3, "none", "")])
    patterns = {
        "DIGIT": r"\d",
        "UNSEEN": "zz",
        "OPEN": "(",
        "EMPTY": r"\d*",
        "EDGE": r"\b",
    }
    invalid_rows = [
        (label, False, None, None, None) for label in ("OPEN", "EMPTY", "EDGE")
    ]
    assert_rows_equal(
        audit.compute_pattern_coverage(pairs, patterns),
        [("DIGIT", True, 4, 3, 2), ("UNSEEN", True, 0, 0, 0), *invalid_rows],
    )
    assert_rows_equal(
        audit.compute_pattern_coverage(pairs, {"OPEN": "("}), invalid_rows[:1]
    )
