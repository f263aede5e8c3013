"""Tests for routers and their metrics. All queries are synthetic."""

from collections import Counter

import numpy as np
import pytest

from carecorpus.frames import derive
from carecorpus.functions.words import word_hashes
from carecorpus.lexicons import MEDICAL_KEYWORDS, MENTAL_HEALTH_KEYWORDS
from carecorpus.operators import model_metrics, router_model, routing
from carecorpus.operators.keyword_weights import INTERCEPT, fit_keyword_weights
from carecorpus.operators.router_model import WORD_FEATURES, Router, try_load_router
from carecorpus.plans.router import train_on_examples, train_router
from carecorpus.queries import routing as routing_queries
from carecorpus.queries import routing_sql
from carecorpus.sources.tables import Tables
from tests.support import (
    assert_rows_equal,
    read_json_lines,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory):
    output = tmp_path_factory.mktemp("router")
    return output, train_router(Tables(spark, data_dir).lines(), str(output))


def test_keywords_count_once_and_ties_default_to_medical(table):
    cases = {
        "Is this ENVIRONMENTAL?": ("mental_health", 0.7),
        "What are the symptoms?": ("medical", 0.7),
        "stress, stress and pain": ("medical", 0.5),
        None: ("medical", 0.5),
    }
    routed = routing.route(table([(text,) for text in cases], "query_text string"))
    assert_rows_equal(
        routed.drop("predicted_label"),
        [(text, *route) for text, route in cases.items()],
    )


def test_route_from_logits_returns_finite_confidence_or_null(table):
    invalid_logits = [
        None,
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [np.nan, 0.0],
        [np.inf, np.inf],
    ]
    cases = [
        ([2.0, 2.0], "mental_health", 0.5),
        ([-3e38, 3e38], "medical", 1.0),
        ([901.0, 900.0], "mental_health", 1 / (1 + np.exp(-1))),
        *((logits, None, None) for logits in invalid_logits),
    ]
    outputs = table(
        [(n, case[0]) for n, case in enumerate(cases)], "n int, logits array<float>"
    )
    routed = routing.route_from_logits(outputs.repartition(2), "logits")
    assert_rows_equal(
        routed.select("n", "domain", "confidence"),
        [(n, *case[1:]) for n, case in enumerate(cases)],
    )


def test_epoch_metrics_deduplicate_rows_and_break_ties_by_earliest_epoch(table):
    logits = {0: [1.0, 0.0], 1: [0.0, 1.0]}
    examples = list(enumerate([(0, 0), (0, 1), (1, 1), (1, 1)]))
    rows = [
        (example_id, epoch, label, logits[predicted], None)
        for epoch in (1, 2)
        for example_id, (label, predicted) in examples + examples[:1]
    ]
    assert_rows_equal(
        model_metrics.compute_router_epoch_metrics(table(rows, "validation_outputs")),
        [(epoch, 4, 0.75, 5 / 6, 0.75, 11 / 15, epoch == 1) for epoch in (1, 2)],
    )


def test_loss_is_averaged_over_all_token_positions(table):
    losses = [
        (1, 1, 0, [1.0, 1.0, None]),
        (2, 1, 1, [2.0, 0.0, 0.0]),
        (2, 1, 1, [2.0, 0.0, 0.0]),
        (3, 1, 0, [np.nan]),
        (4, 1, 0, None),
        (1, 2, 0, []),
        (1, 3, 0, [np.inf, -np.inf]),
    ]
    outputs = table([(*row[:3], None, row[3]) for row in losses], "validation_outputs")
    assert_rows_equal(
        model_metrics.compute_domain_weighted_loss(outputs),
        [(1, 2, 6, 4.4 / 6, 4 / 6), (2, 1, 0, None, None)],
    )


def test_best_epoch_is_selected_and_accurate_on_test_split(trained):
    output, results = trained
    metrics = {
        row["stage"]: row
        for row in read_json_lines(output / "run-00000001" / "metrics")
    }
    accuracies = [metrics[f"epoch_{epoch}"]["accuracy"] for epoch in (1, 2, 3)]
    assert metrics["best"]["epoch"] == accuracies.index(max(accuracies)) + 1

    test_rows = results.held_out.filter("split = 'test'").collect()
    accuracy = np.mean([row.label == row.predicted_label for row in test_rows])
    assert accuracy == pytest.approx(metrics["best"]["accuracy"])
    assert accuracy >= 0.85
    assert all(0.5 <= row.confidence <= 1 for row in test_rows)


def test_idf_weights_are_saved_and_selected_only_if_accuracy_is_no_worse(
    spark, data_dir, trained
):
    output, results = trained
    examples = collect_sorted_rows(
        run_sql(routing_sql.ROUTING_EXAMPLES, data_dir), "split", "question"
    )
    train_docs = [
        {h % WORD_FEATURES for h in word_hashes(q)}
        for split, q in examples
        if split == "train"
    ]
    features, doc_freqs = np.array(
        list(Counter(h for doc in train_docs for h in doc).items())
    ).T
    idf = 1 + np.log((1 + len(train_docs)) / (1 + doc_freqs))
    saved_router = Router.load(spark, f"{output}/run-00000001/epoch_1/weighting=idf")
    assert saved_router.idf[features] == pytest.approx(
        idf / np.average(idf, weights=doc_freqs)
    )

    candidates = results.candidates.collect()
    (selected,) = [row for row in candidates if row.kept]
    assert len(candidates) == 6
    assert selected == min(
        candidates, key=lambda row: (-row.accuracy, row.weighting, row.epoch)
    )
    assert (Router.load(spark, str(output)).idf == 1).all() == (
        selected.weighting == "plain"
    )


def test_idf_weighting_is_rejected_when_it_lowers_accuracy(
    table, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        router_model, "inverse_document_frequencies", lambda _: 0 * Router().idf
    )
    rows = [
        (n, ("train", "validation")[n > 30], ("sad", "flu")[n % 2], n % 2)
        for n in range(41)
    ]
    examples = table(rows, "line_id bigint, split string, question string, label int")
    results = train_on_examples(
        examples, str(tmp_path), router_model.RouterTraining(epochs=1)
    )
    assert collect_sorted_rows(results.candidates) == [
        ("idf", 1, 10, 0.5, False),
        ("plain", 1, 10, 1.0, True),
    ]


def test_missing_idf_column_defaults_to_ones(spark, tmp_path):
    Router().to_table(spark).drop("idf").write.parquet(str(tmp_path / "old"))
    assert (Router.load(spark, str(tmp_path / "old")).idf == 1).all()


def test_training_on_stored_lines_is_reproducible(spark, data_dir, trained):
    _, results = trained
    predictions = routing_queries.train_router(spark, data_dir)
    assert_rows_equal(
        predictions, collect_sorted_rows(results.held_out, *predictions.columns)
    )
    assert_rows_equal(
        routing_queries.train_router_epochs(spark, data_dir),
        collect_sorted_rows(results.metrics),
    )


def test_training_ignores_row_order_and_test_split(spark, data_dir, trained, tmp_path):
    lines = Tables(spark, data_dir).lines().filter("split != 'test'").repartition(3)
    results = train_router(lines, str(tmp_path))
    expected, actual = (
        Router.load(spark, str(path)).weights for path in (trained[0], tmp_path)
    )
    assert np.allclose(expected, actual, rtol=0, atol=1e-12)
    assert tuple(results.metrics.filter("stage = 'best'").first())[3:] == (
        0,
        0,
        0,
        0,
        0,
    )


def test_saved_router_routes_arbitrary_text(spark, table, trained):
    texts = ["I feel anxious and alone", "I FEEL ANXIOUS AND ALONE", "zzzz", "", None]
    router = try_load_router(spark, str(trained[0]))
    queries = table(list(enumerate(texts)), "n int, query_text string")
    routes = collect_sorted_rows(
        routing.route(queries, router=router), "n", "domain", "confidence"
    )
    assert routes[0][1:] == routes[1][1:]
    assert routes[0][1] == "mental_health"
    assert all(0.5 <= confidence <= 1 for _, _, confidence in routes)


def test_try_load_router_returns_none_for_missing_or_invalid_model(spark, tmp_path):
    (tmp_path / "corrupt").write_text("made-up bytes, not Parquet")
    spark.range(3).write.parquet(str(tmp_path / "other"))
    for name in ("absent", "corrupt", "other"):
        assert try_load_router(spark, str(tmp_path / name)) is None


def test_trained_router_mostly_agrees_with_confident_keyword_routes(spark, data_dir):
    rows = routing_queries.route_with_model(spark, data_dir).collect()
    assert len({row.query_id for row in rows}) == len(rows)
    assert min(Counter(row.domain for row in rows).values()) in range(
        len(rows) // 4, len(rows)
    )
    confident_rows = [row for row in rows if row.keyword_confidence == 0.7]
    assert np.mean([row.domain == row.keyword_domain for row in confident_rows]) >= 0.65


def test_keyword_weights_match_newton_method_solution(spark, data_dir):
    examples = collect_sorted_rows(run_sql(routing_sql.ROUTING_EXAMPLES, data_dir))
    train = [
        (text.lower(), label) for _, split, text, label in examples if split == "train"
    ]
    keywords = MENTAL_HEALTH_KEYWORDS + MEDICAL_KEYWORDS
    features = np.array(
        [[word in text for word in (*keywords, "")] for text, _ in train], float
    )
    labels = np.array([label for _, label in train])
    penalties = np.append(np.full(len(keywords), 0.01), 0)
    weights = np.zeros(len(keywords) + 1)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (probabilities - labels) / len(train) + penalties * weights
        )
        hessian = (
            features.T * (probabilities * (1 - probabilities)) @ features / len(train)
        )
        weights -= np.linalg.solve(hessian + np.diag(penalties), gradient)

    rows = collect_sorted_rows(routing_queries.fit_keyword_weights(spark, data_dir))
    fitted = {feature: stats for feature, *stats in rows}
    counts, odds_ratios = zip(
        *(fitted[name] for name in (*keywords, INTERCEPT)), strict=True
    )
    assert list(counts) == features.sum(axis=0).tolist()
    assert odds_ratios == pytest.approx(np.exp(weights), rel=1e-3)


def test_keyword_weights_require_both_labels(table):
    questions = table([("pain",), ("pain",), ("pain",)], "question string")
    assert fit_keyword_weights(derive(questions, label="1")).isEmpty()
    mixed_labels_df = derive(questions, label="1").union(
        derive(questions.limit(1), label="0")
    )
    assert_rows_equal(
        fit_keyword_weights(mixed_labels_df, ["pain", "mood"]),
        [("pain", 4, 1.0), ("mood", 0, 1.0), (INTERCEPT, 4, 3.0)],
    )
