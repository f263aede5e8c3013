"""Prepare all artifacts for a training run from a single scan of the records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carecorpus.constants import SPLITS
from carecorpus.frames import derive
from carecorpus.functions.sql import literal
from carecorpus.operators.model_metrics import compute_classification_metrics
from carecorpus.operators.records import filter_valid_records
from carecorpus.operators.router_model import RouterTraining
from carecorpus.plans.router import train_on_examples
from carecorpus.plans.training_set import (
    TrainingSetSettings,
    dataset_sizes,
    store_training_lines,
    write_token_tables,
)
from carecorpus.policy import SitePolicy
from carecorpus.session import run_concurrently
from carecorpus.sources.sinks import current_timestamp, new_run

_ROUTER_METRICS = ("accuracy", "precision", "recall", "f1")


def prepare_training_run(
    lines: DataFrame,
    policy: SitePolicy,
    output: str,
    inputs: Sequence[str],
    settings: TrainingSetSettings | None = None,
) -> DataFrame:
    """Write `training_set`, `router`, and a `report` of sizes, router metrics, inputs and timestamp.

    `lines` holds the parsed lines of all three splits. Returns every valid record, with tokens for
    `chosen` records and router predictions for validation and test records.
    """
    spark = lines.sparkSession
    settings = settings or TrainingSetSettings()
    materialized_df = store_training_lines(lines, SPLITS)
    examples = filter_valid_records(materialized_df).select(
        "line_id", "split", "question", "label"
    )
    training_set_df, router_results = run_concurrently(
        spark,
        lambda: write_token_tables(
            materialized_df, policy, f"{output}/training_set", settings
        ),
        lambda: train_on_examples(
            examples, f"{output}/router", RouterTraining(seed=settings.seed)
        ),
    )
    metrics = {
        row.split: {name: row[name] for name in _ROUTER_METRICS}
        for row in compute_classification_metrics(
            router_results.held_out, by=["split"]
        ).collect()
    }
    run_metadata = {
        "router": metrics,
        "inputs": inputs,
        "timestamp": current_timestamp(),
    }
    report = derive(
        dataset_sizes(training_set_df),
        **{name: literal(value) for name, value in run_metadata.items()},
    )
    with new_run(spark, output) as run:
        run.write_report("report", report)

    tokens = training_set_df.filter("chosen").select(
        "line_id", "chosen", "position", "text", "input_ids", "attention_mask", "labels"
    )
    return (
        filter_valid_records(materialized_df)
        .select("line_id", "split", "label", "usable")
        .join(tokens, "line_id", "left")
        .join(
            router_results.held_out.select("line_id", "predicted_label", "confidence"),
            "line_id",
            "left",
        )
        .fillna({"chosen": False})
    )
