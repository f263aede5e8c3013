"""Tests for deduplication, validation and profiling. All question-answer pairs are synthetic."""

import math

import pytest
from pyspark.errors import PySparkException

from carecorpus.operators import cleaning, profiling
from carecorpus.queries import corpus, corpus_sql
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql

QUESTION = "Is rest enough?"
ANSWER = "It often is, given a few days."


def test_dedup_keeps_first_row_by_source_priority_then_id(pairs_of):
    pairs_df = pairs_of(
        [
            ("medquad", -5, "q", "a"),
            ("mentalchat", 9, "q", "a"),
            ("mentalchat", 7, "q", "a"),
            ("medquad", 1, "Q", "a"),
            ("medquad", 2, "", "qa"),
            ("medquad", 3, "qa", ""),
            ("medquad", 4, None, "a"),
        ]
    )
    assert_rows_equal(
        cleaning.dedup_keep_first(pairs_df).select("source", "row_id", "copies"),
        [("mentalchat", 7, 3), ("medquad", 1, 1), ("medquad", 2, 1), ("medquad", 3, 1)],
    )


def test_dedup_raises_on_unknown_source(pairs_of):
    with pytest.raises(PySparkException, match="not among"):
        cleaning.dedup_keep_first(pairs_of([("forum", 1, "q", "a")])).collect()


def test_length_bounds_are_inclusive_and_count_code_points(pairs_of):
    expected_reasons = {
        (10, 20): None,
        (12_000, 30_000): None,
        (9, 20): "Question length out of range (9)",
        (12_001, 20): "Question length out of range (12001)",
        (10, 19): "Answer length out of range (19)",
        (10, 30_001): "Answer length out of range (30001)",
        (8, 6): "Question length out of range (8)",
    }
    validated_df = cleaning.validate_pairs(
        pairs_of([("s", 1, "😀" * q, "é" * a) for q, a in expected_reasons])
    )
    assert_rows_equal(
        validated_df.select("question_length", "answer_length", "valid", "reason"),
        [
            (*lengths, reason is None, reason)
            for lengths, reason in expected_reasons.items()
        ],
    )


def test_cleaning_funnel_accounts_for_every_row(pairs_of):
    pairs_df = pairs_of(
        [
            ("mentalchat", 1, QUESTION, ANSWER),
            ("medquad", 1, QUESTION, ANSWER),
            ("medquad", 2, QUESTION, None),
            ("medquad", 3, "555-123-4567", ANSWER),
            ("medquad", 4, "555-123-4567", ANSWER),
        ]
    )
    assert_rows_equal(
        profiling.compute_cleaning_funnel(pairs_df),
        [
            ("mentalchat", 1, 0, 0, 0, 1),
            ("medquad", 4, 1, 2, 1, 0),
            ("all", 5, 1, 2, 1, 1),
        ],
    )


def test_corpus_stats_use_sample_standard_deviation(pairs_of):
    pairs_df = pairs_of(
        [("medquad", length, "q" * length, "a") for length in (10, 20, 30)]
    )
    question_stats = (20.0, 10.0, 10, 30)
    answer_stats = (1.0, 0.0, 1, 1)
    assert_rows_equal(
        profiling.compute_corpus_stats(pairs_df),
        [(3, 0, 3, *question_stats, *answer_stats, 3, 1)],
    )


def test_reports_return_zero_counts_for_empty_input(pairs_of, table):
    empty_pairs_df = pairs_of([])
    sources = ("mentalchat", "medquad", "all")
    assert_rows_equal(
        profiling.compute_cleaning_funnel(empty_pairs_df),
        [(source, 0, 0, 0, 0, 0) for source in sources],
    )
    assert_rows_equal(
        profiling.approx_distinct_texts(empty_pairs_df),
        [(source, 0, 0, 0, 0) for source in sources],
    )
    assert_rows_equal(
        profiling.compute_corpus_stats(empty_pairs_df), [(0, 0, 0, *[None] * 8, 0, 0)]
    )
    empty_records_df = table([], "split string, source string")
    assert_rows_equal(
        profiling.count_by_split(empty_records_df), [("total", None, None, 0, 0, 0)]
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    approx_rows = collect_sorted_rows(corpus.distinct_texts_approx(spark, data_dir))
    exact_rows = collect_sorted_rows(run_sql(corpus_sql.DISTINCT_TEXTS, data_dir))
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.03)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    pairs = run_sql(corpus_sql.COMPLETE_PAIRS, data_dir).to_pylist()
    quantiles = collect_sorted_rows(corpus.length_quantiles_approx(spark, data_dir))
    assert len(quantiles) == 2 * 2 * len(profiling.PERMILLES)
    for source, field, permille, record_count, length in quantiles:
        lengths = sorted(len(pair[field]) for pair in pairs if pair["source"] == source)
        rank = record_count * permille / 1000
        tolerance = record_count * 0.0005 + 1
        assert record_count == len(lengths)
        assert (
            length
            in lengths[
                max(math.ceil(rank - tolerance), 1) - 1 : math.floor(rank + tolerance)
            ]
        )
