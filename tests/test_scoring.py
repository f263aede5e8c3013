"""Tests for evaluation metrics and summaries. All responses and judge replies are synthetic."""

import math
from collections import Counter

import pytest

from carecorpus.functions.overlap import ngram_overlap
from carecorpus.operators import empathy, evaluation
from tests.support import assert_rows_equal, random_texts, evaluate_expression


@pytest.fixture
def samples_of(table):
    """Return a factory that builds one run's samples from (generated, expected, domain) tuples."""
    return lambda rows: table(
        [(n, "run", "q", *row) for n, row in enumerate(rows)], "eval_samples"
    )


@pytest.fixture
def ratings_of(table):
    """Return a factory that builds ratings from (sample_id, reply) tuples in arrival order."""

    def build(replies):
        rows = [(reply_id, "sample", *reply) for reply_id, reply in enumerate(replies)]
        return empathy.get_latest_judge_ratings(table(rows, "judge_replies"), "sample")

    return build


def test_clipped_ngram_counts_match_python_reference(table):
    texts = random_texts(["a ", "b ", "é ", " ", "a"], count=6000, longest=25) + [
        None,
        "a",
    ]
    rows = list(zip(range(3001), texts[0::2], texts[1::2], strict=True))

    def count_ngrams(text, n):
        tokens = (text or "").split()
        return Counter(
            tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)
        )

    def compute_overlap(left, right):
        match_counts = [
            (count_ngrams(left, n) & count_ngrams(right, n)).total()
            for n in (1, 2, 3, 4)
        ]
        return (
            count_ngrams(left, 1).total(),
            count_ngrams(right, 1).total(),
            *match_counts,
        )

    pairs_df = table(rows, "n int, one string, other string").coalesce(1)
    overlaps_df = pairs_df.withColumn("counts", ngram_overlap("one", "other", max_n=4))
    assert_rows_equal(
        overlaps_df.select("n", "counts.*"),
        [(n, *compute_overlap(*pair)) for n, *pair in rows],
    )


def test_scores_match_hand_computed_values(samples_of):
    smoothed_bleu = math.exp(-1 / 3) * (0.8 + 0.2 * 0.1**0.25)
    cases = [
        ("the cat sat", "the cat sat down", smoothed_bleu, 6 / 7, 6 / 7),
        ("One two three four", "one two three four", 1.0, 1.0, 1.0),
        ("cats", "cat", 0.0, 1.0, 0.0),
        ("therapy.", "therapy", 0.0, 1.0, 0.0),
        ("", "a", 0.0, 0.0, 0.0),
        ("a", None, 0.0, 0.0, 0.0),
        (None, "a", 0.0, 0.0, 0.0),
    ]
    scored_df = evaluation.score_responses(
        samples_of([(*case[:2], "medical") for case in cases])
    )
    text_columns = "generated_response", "reference_answer"
    assert_rows_equal(scored_df.select(*text_columns, "bleu", "rouge", "f1"), cases)


def test_keywords_have_triple_weight(samples_of):
    samples_df = samples_of([("therapy helps helps", "therapy is useful", "medical")])
    scored_df = evaluation.score_responses(samples_df)
    assert_rows_equal(
        scored_df.select("precision", "recall", "f1"), [(0.75, 0.6, 2 / 3)]
    )


def test_lexicon_empathy_scores(spark):
    cases = {
        "I hear you. That sounds really difficult.": 0.8,
        "Just get over it. Stop worrying.": 0.0,
        "Call 988, 988.": 0.45,
        "w " * 50: 0.3,
        " w\xa0" * 51: 0.35,
        "w\n" * 101: 0.4,
        None: None,
    }
    assert evaluate_expression(
        spark, empathy.lexicon_empathy("text"), list(cases)
    ) == list(cases.values())


def test_rating_uses_latest_reply_and_is_null_unless_numeric(ratings_of):
    cases = {
        "1.7": 1.0,
        "-1": 0.0,
        "\xa0.5\n": 0.5,
        "8e-1": 0.8,
        "1e999": 1.0,
        "0.7f": None,
        "0,6": None,
        "NaN": None,
        "５": None,
        "": None,
        None: None,
    }
    replies = [(len(cases), "0.9"), *enumerate(cases), (len(cases), "high")]
    assert_rows_equal(ratings_of(replies), list(enumerate([*cases.values(), None])))


def test_summaries_skip_null_empathy_and_count_failures_as_zero(samples_of, ratings_of):
    samples_df = samples_of(
        [
            ("a", "a", "mental_health"),
            ("b", "a", "mental_health"),
            (None, "a", "mental_health"),
            ("a", "a", None),
        ]
    )
    scored_df = evaluation.score_responses(
        samples_df, ratings_of([(0, "0.9"), (2, "1"), (3, "1")])
    )
    summary_df = evaluation.summarize_evaluation(scored_df)
    assert_rows_equal(
        summary_df.select("empathy_mean", "empathy_std", "empathy_count"),
        [(0.6, 0.3, 2)],
    )
    assert_rows_equal(
        summary_df.select(
            "f1_mean", "f1_std", "f1_count", "failed", "mental_health", "general"
        ),
        [(0.5, 0.5, 4, 1, 2, 1)],
    )


def test_agreement_correlation_is_null_for_constant_scores(samples_of, ratings_of):
    samples_df = samples_of([("a", "a", "mental_health")] * 3)
    agreement_df = evaluation.compute_judge_agreement(
        samples_df, ratings_of([(0, "0.1"), (1, "0.7")])
    )
    assert_rows_equal(agreement_df, [("run", 2, 1, 0.4, 0.3, 0.3, None)])
