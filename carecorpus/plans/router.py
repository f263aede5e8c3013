"""Train the domain router, select the best epoch by validation accuracy, and evaluate it."""

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from carecorpus.constants import TEST, TRAIN, VALIDATION
from carecorpus.frames import derive, create_local_df
from carecorpus.functions.sql import literal
from carecorpus.operators.model_metrics import compute_classification_metrics
from carecorpus.operators.records import filter_splits, build_routing_examples
from carecorpus.operators.router_model import (
    MODEL_OUTPUT,
    WEIGHTINGS,
    Router,
    RouterTraining,
    train_epochs,
    with_features,
)
from carecorpus.operators.routing import route_by_features
from carecorpus.session import run_concurrently
from carecorpus.sources.sinks import Run, new_run
from carecorpus.storage import materialize

_METRICS_SCHEMA = (
    "stage string, split string, epoch int, examples bigint,"
    " accuracy double, precision double, recall double, f1 double"
)
_CANDIDATES_SCHEMA = (
    "weighting string, epoch int, examples bigint, accuracy double, kept boolean"
)


class _RouterMetrics(NamedTuple):
    examples: int = 0
    accuracy: float = 0.0
    precision: float = 0.0
    recall: float = 0.0
    f1: float = 0.0


@dataclass(frozen=True)
class RouterResults:
    """Per-epoch validation metrics, plus the best model's test metrics and held-out predictions.

    `candidates` holds the validation accuracy of both weighting schemes after each epoch.
    """

    metrics: DataFrame
    held_out: DataFrame
    candidates: DataFrame


def train_router(
    lines: DataFrame, output: str, settings: RouterTraining = RouterTraining()
) -> RouterResults:
    """Train the router and write per-epoch checkpoints, the best one as `model`, and the reports.

    Trains on the questions of all train records in the parsed `lines`, without class balancing.
    Ties in validation accuracy go to the earliest epoch. IDF weights are used, and saved with the
    model, unless they lower the best validation accuracy. Pass `output` to `Router.load` to load
    the model.
    """
    return train_on_examples(build_routing_examples(lines), output, settings)


def train_on_examples(
    labelled_df: DataFrame, output: str, settings: RouterTraining = RouterTraining()
) -> RouterResults:
    """Train the router as in `train_router`, from `(line_id, split, question, label)` rows."""
    spark = labelled_df.sparkSession
    features_df = with_features(labelled_df, "question")
    examples = materialize(features_df.drop("question"), "router-examples")

    with new_run(spark, output) as run:
        val_metrics = {}
        epochs = train_epochs(filter_splits(examples, TRAIN), ["line_id"], settings)
        for epoch, routers in enumerate(epochs, start=1):
            epoch_metrics = _save_and_evaluate(
                run, f"epoch_{epoch}", routers, examples, VALIDATION
            )
            val_metrics |= {(name, epoch): epoch_metrics[name] for name in routers}

        candidate_keys = sorted(val_metrics, key=lambda key: WEIGHTINGS.index(key[0]))
        weighting, best_epoch = best_key = max(
            candidate_keys, key=lambda key: val_metrics[key].accuracy
        )
        best_router = Router.load(
            spark, run.path(f"epoch_{best_epoch}/weighting={weighting}")
        )
        test_metrics = _save_and_evaluate(
            run, MODEL_OUTPUT, {weighting: best_router}, examples, TEST
        )
        metric_rows = [
            (f"epoch_{epoch}", VALIDATION, epoch, *val_metrics[weighting, epoch])
            for epoch in range(1, settings.epochs + 1)
        ]
        metric_rows.append(("best", TEST, best_epoch, *test_metrics[weighting]))
        candidate_rows = [
            (*key, *val_metrics[key][:2], key == best_key) for key in candidate_keys
        ]
        metrics, candidates = run_concurrently(
            spark,
            lambda: _report(run, "metrics", metric_rows, _METRICS_SCHEMA),
            lambda: _report(run, "candidates", candidate_rows, _CANDIDATES_SCHEMA),
        )

    held_out = route_by_features(filter_splits(examples, VALIDATION, TEST), best_router)
    return RouterResults(metrics, held_out.drop("features"), candidates)


def _save_and_evaluate(
    run: Run,
    table_name: str,
    routers: dict[str, Router],
    examples: DataFrame,
    split: str,
) -> dict[str, _RouterMetrics]:
    def union_with_weighting(dfs: list[DataFrame]) -> DataFrame:
        tagged_dfs = (
            derive(df, weighting=literal(weighting))
            for weighting, df in zip(routers, dfs)
        )
        return reduce(DataFrame.union, tagged_dfs)

    prediction_dfs = [
        route_by_features(filter_splits(examples, split), router)
        for router in routers.values()
    ]
    models_df = union_with_weighting(
        [router.to_table(run.spark) for router in routers.values()]
    )
    rows, _ = run_concurrently(
        run.spark,
        compute_classification_metrics(
            union_with_weighting(prediction_dfs), by=["weighting"]
        ).collect,
        lambda: run.write_table(table_name, models_df.coalesce(1), "weighting"),
    )
    metrics = {
        row.weighting: _RouterMetrics(*(row[field] for field in _RouterMetrics._fields))
        for row in rows
    }
    return dict.fromkeys(routers, _RouterMetrics()) | metrics


def _report(run: Run, name: str, rows: list[tuple], schema: str) -> DataFrame:
    return run.write_report(name, create_local_df(run.spark, rows, schema).coalesce(1))
