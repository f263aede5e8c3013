"""Tests for report queries against hand-calculated values. All rows are synthetic."""

import math
from datetime import datetime

import pytest

from carecorpus.queries import (
    corpus,
    deidentification,
    responses,
    routing,
    scoring,
    training,
)
from carecorpus.sources.tables import Tables
from tests.support import assert_rows_equal, make_record_line

TWENTY, THIRTY = "a" * 20, "😀" * 30


def medical(row_id, question, answer, focus=None):
    return row_id, None, None, None, focus, None, question, answer


def at(hour):
    return datetime(2025, 3, 1, hour)


@pytest.fixture
def sources(folder_of):
    return folder_of(
        counsel_pairs=[
            (9, None, "Mail a@b.co now?", f"{TWENTY} 3/30/2011"),
            (3, None, "Ten chars?", TWENTY),
            (4, None, "someone@example.org", TWENTY),
            (5, None, None, TWENTY),
        ],
        medical_pairs=[
            medical(1, "Ten chars?", TWENTY),
            medical(2, "Twelve chars", THIRTY),
            medical(3, "Twelve chars", TWENTY[1:]),
        ],
    )


def test_cleaned_corpus_summary(spark, sources):
    # After redaction, row 9's question and answer have 17 and 27 characters; row 4's question has 7.
    assert_rows_equal(
        corpus.summarize_cleaned_corpus(spark, sources),
        [
            ("mentalchat", 2, 13.5, 17, 23.5, 27, 2, 1),
            ("medquad", 1, 12.0, 12, 30.0, 30, 0, 0),
        ],
    )


def test_first_rejected_pairs(spark, sources):
    expected = [
        ("mentalchat", 4, "Question length out of range (7)"),
        ("medquad", 3, "Answer length out of range (19)"),
    ]
    assert_rows_equal(corpus.first_rejected_pairs(spark, sources), expected)
    assert_rows_equal(
        corpus.first_rejected_pairs(spark, sources, limit=1), expected[:1]
    )


def test_topic_statistics(spark, folder_of):
    rows = [
        ("ab", "x", "flu"),
        ("AB", "x", "flu"),
        ("abcde", "x", "flu"),
        ("q", None, "flu"),
    ]
    rows += [("q", None, "Flu"), (" é", "", None)]
    input_dir = folder_of(
        medical_pairs=[medical(n, *row) for n, row in enumerate(rows)]
    )
    assert_rows_equal(
        corpus.topic_stats(spark, input_dir),
        [
            ("flu", 4, 3, 3.0, math.sqrt(3), 2, 5, 1.0, 0.0, 1, 1, 3, 1),
            ("Flu", 1, 0, *[None] * 8, 0, 0),
            (None, 1, 1, 2.0, None, 2, 2, 0.0, None, 0, 0, 1, 1),
        ],
    )


def test_redaction_totals(spark, folder_of):
    spans = [
        (1, 0, 7, "PERSON"),
        (1, 0, 7, "PERSON"),
        (1, 0, 99, "PERSON"),
        (2, 2, 6, "DISEASE"),
    ]
    input_dir = folder_of(
        counsel_pairs=[
            (1, None, "Kim Lee, a@b.co", "cc@d.org"),
            (2, None, "x@flu.org", None),
        ],
        medical_pairs=[],
        entity_mentions=[
            (n, "mentalchat", row_id, "question", "clinical", *span, None)
            for n, (row_id, *span) in enumerate(spans)
        ],
    )
    assert_rows_equal(
        deidentification.redaction_totals(spark, input_dir),
        [
            ("mentalchat", "PERSON", 2, 1, 1, 7, 1),
            ("mentalchat", "EMAIL", 3, 2, 2, 14, 1),
            ("mentalchat", "USERNAME", 1, 0, 0, 0, 0),
            ("mentalchat", "DISEASE", 1, 1, 0, 0, 0),
        ],
    )


@pytest.fixture
def chat(folder_of):
    queries = [
        (1, 7, at(3), "So much stress"),
        (2, 7, at(1), "Suicide?"),
        (2, 7, at(1), "Suicide?"),
        (3, 7, at(3), "Can pills stop pain?"),
        (4, 7, at(9), "QUIT"),
        (5, 8, at(5), "A diet?"),
        (6, 8, at(6), "A vaccine?"),
        (7, 9, at(7), " "),
    ]
    attempts = [
        (1, "Rest. Rest. Sleep."),
        (2, "Hm."),
        (3, "Fine."),
        (3, None),
        (5, "Eat well."),
    ]
    rows = [
        (n, "chat", query_id, at(0), text, None)
        for n, (query_id, text) in enumerate(attempts)
    ]
    return folder_of(chat_queries=queries, completions=rows)


def test_guardrail_activity(spark, chat):
    assert_rows_equal(
        responses.guardrail_activity(spark, chat),
        [
            ("mental_health", 2, 2, 0, 0, 1, 0, 1, 1, 2),
            ("medical", 3, 1, 1, 1, 0, 1, 0, 1, 1),
        ],
    )


def test_session_summaries(spark, chat):
    assert_rows_equal(
        responses.session_summary(spark, chat),
        [
            (7, 3, 2, 1, 2, at(1), at(3), at(1), "medical"),
            (8, 2, 0, 2, 0, at(5), at(6), None, "medical"),
        ],
    )


def test_cleanup_score_effect(spark, folder_of):
    generated = ["[/INST] Rest.", "Click here now.", "Rest.", None]
    rows = [
        (n, "run", "q", text, "rest.", "medical") for n, text in enumerate(generated)
    ]
    # Unigram precision is 1/1 or 1/2; smoothing gives each higher n-gram order 0.1 matches.
    exact, partial = (
        0.5 * p + 0.3 * (p * 0.1) ** 0.5 + 0.2 * (p * 0.001) ** 0.25 for p in (1, 0.5)
    )
    assert_rows_equal(
        scoring.cleanup_score_effect(spark, folder_of(eval_samples=rows)),
        [
            (
                "run",
                3,
                2,
                1,
                (partial + exact) / 3,
                2 * exact / 3,
                (2 / 3 + 1) / 3,
                2 / 3,
            )
        ],
    )


@pytest.fixture
def samples(folder_of):
    rows = [
        ("a", "{response} 5%", ' "$1\\ ', "mental_health"),
        ("a", None, "", "mental_health"),
        ("a", "q", "r", "medical"),
        ("a", "q", "r", "Medical"),
        ("a", "q", "r", None),
        ("b", "q", None, "mental_health"),
    ]
    return folder_of(
        eval_samples=[(n, *row[:3], "", row[3]) for n, row in enumerate(rows)]
    )


def test_judge_prompts(spark, samples):
    rubric = Tables(spark, samples).policy().rubric
    assert_rows_equal(
        scoring.build_judge_prompts(spark, samples),
        [
            (
                0,
                rubric.replace("{response}", ' "$1\\ ').replace(
                    "{question}", "{response} 5%"
                ),
            ),
            (1, rubric.replace("{response}", "").replace("{question}", "")),
        ],
    )


def test_domain_distribution(spark, samples):
    assert_rows_equal(
        scoring.domain_distribution(spark, samples),
        [("a", 2, 1, 2, 0), ("b", 0, 0, 0, 1)],
    )


@pytest.fixture
def records(folder_of):
    questions = [("stress", "mentalchat")] * 2 + [
        ("hello", "mentalchat"),
        ("pain", "MentalChat"),
    ]
    lines = [
        ("train", make_record_line(question, "a", source))
        for question, source in questions
    ]
    lines += [("test", make_record_line("mood", "", "")), ("validation", "{")]
    return folder_of(finetune_lines=[(n, *line) for n, line in enumerate(lines)])


def test_keyword_router_metrics(spark, records):
    # Train split precision, recall and F1: 1, 2/3, 0.8 for mental health; 1/2, 1, 2/3 for medical.
    assert_rows_equal(
        routing.keyword_router_metrics(spark, records),
        [
            ("train", 4, 1, 1, 0, 0.75, 3.5 / 4, 0.75, (2.4 + 2 / 3) / 4),
            ("test", 1, 0, 0, 1, 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_split_counts(spark, records):
    assert_rows_equal(
        training.split_counts(spark, records),
        [
            ("source", "train", "mentalchat", 3, 3, 0),
            ("source", "train", "MentalChat", 1, 0, 1),
            ("source", "test", "", 1, 0, 1),
            ("split", "train", None, 4, 3, 1),
            ("split", "test", None, 1, 0, 1),
            ("total", None, None, 5, 3, 2),
        ],
    )
