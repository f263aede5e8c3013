"""Tests for physical plan properties that determine whether jobs scale on a large cluster."""

import pytest

from carecorpus.operators import cleaning, evaluation, sampling
from carecorpus.operators.completions import get_latest_attempts
from carecorpus.operators.records import recover_pairs
from carecorpus.plans.corpus import clean_pairs
from carecorpus.queries import deidentification, responses, training
from carecorpus.sources.tables import TEXT_PARTITIONS_CONF, Tables
from tests.support import get_physical_plan, get_shuffled_columns


@pytest.fixture
def tables(spark, data_dir):
    return Tables(spark, data_dir)


def test_pattern_redaction_uses_no_shuffle_or_python_udf(spark, data_dir):
    plan = get_physical_plan(deidentification.redact_identifiers(spark, data_dir))
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_texts_are_repartitioned_when_configured(spark, data_dir):
    session = spark.newSession()
    session.conf.set(TEXT_PARTITIONS_CONF, "3")
    assert "RoundRobinPartitioning(3)" in get_physical_plan(
        Tables(session, data_dir).lines()
    )


def test_cleaning_with_stored_mentions_shuffles_text_once(tables, no_broadcasts):
    cleaned = clean_pairs(tables.pairs(), deidentification.load_stored_entities(tables))
    assert sum("answer" in columns for columns in get_shuffled_columns(cleaned)) == 1


def test_tagger_redaction_scans_each_source_once(spark, data_dir, no_broadcasts):
    plan = get_physical_plan(deidentification.deidentify_with_model(spark, data_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 0)


def test_labeled_tokens_are_padded_without_join(spark, data_dir, no_broadcasts):
    assert "Exchange" not in get_physical_plan(
        training.tokenize_labeled(spark, data_dir)
    )


def test_cleaning_shuffles_once_and_validation_does_not_reevaluate_regexes(tables):
    cleaned = clean_pairs(tables.pairs())
    plan = get_physical_plan(cleaned.filter("valid"))
    assert plan.count("Exchange") == 1
    assert plan.count("regexp_extract_all") == get_physical_plan(cleaned).count(
        "regexp_extract_all"
    )


def test_deduplication_and_latest_attempts_use_partial_aggregation(tables):
    plan = get_physical_plan(cleaning.dedup_keep_first(tables.pairs()))
    assert "partial_min" in plan
    assert "SortAggregate" not in plan
    assert "IsNotNull(answer)" in plan
    assert "document_url" not in plan
    assert "partial_max_by" in get_physical_plan(
        get_latest_attempts(tables.read("completions"), "chat")
    )


def test_stratified_split_does_not_shuffle(tables):
    assert "Exchange" not in get_physical_plan(
        sampling.stratified_split(tables.pairs())
    )


def test_lines_are_parsed_once(tables):
    parsed_plan = get_physical_plan(tables.lines())
    filtered_plan = get_physical_plan(recover_pairs(tables.lines()))
    assert filtered_plan.count("from_json") == parsed_plan.count("from_json")
    assert sum("from_json" in node for node in filtered_plan.splitlines()) == 1


def test_scoring_does_not_shuffle(tables):
    assert "Exchange" not in get_physical_plan(
        evaluation.score_responses(tables.read("eval_samples"))
    )


@pytest.mark.parametrize("by", [(), ["run_name"]])
def test_manual_review_sampling_does_not_shuffle_text(tables, by):
    review_samples = evaluation.sample_for_manual_review(
        tables.read("eval_samples"), by, size=5_000
    )
    assert not get_shuffled_columns(review_samples)
    assert "TakeOrdered" not in get_physical_plan(review_samples)


def test_guardrails_use_no_python_udf(spark, data_dir):
    assert "Python" not in get_physical_plan(
        responses.guardrail_activity(spark, data_dir)
    )


@pytest.mark.parametrize(
    "query", [deidentification.deidentify_with_model, deidentification.gazetteer_spans]
)
def test_tagger_is_called_once_per_source(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert plan.count("tag_texts(") == plan.count("FileScan") == 2
