"""Validation metrics for the router and the language model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carecorpus.constants import DOMAINS
from carecorpus.frames import aggregate, with_columns_no_pushdown, derive
from carecorpus.functions.sql import Sql, is_finite, literal, safe_divide
from carecorpus.operators.routing import route_from_logits

MENTAL_HEALTH_LOSS_WEIGHT = 1.2

_EXAMPLE_KEY = ["example_id", "epoch"]


def compute_classification_metrics(
    predictions: DataFrame, by: Sequence[str] = (), **extra_aggs: Sql
) -> DataFrame:
    """Compute classification metrics from `label` and `predicted_label`.

    The result also includes the `examples` count and any `extra_aggs`. Precision, recall and F1
    are averaged over the classes, weighted by support. Undefined ratios default to 0.
    """
    precision_terms, f1_terms = [], []
    for label in range(len(DOMAINS)):
        support = f"count_if(label = {label})"
        predicted = f"count_if(predicted_label = {label})"
        true_positives = f"count_if(label = {label} AND predicted_label = {label})"
        precision_terms.append(f"{support} * {safe_divide(true_positives, predicted)}")
        f1_terms.append(
            f"{support} * 2 * {safe_divide(true_positives, f'{predicted} + {support}')}"
        )
    accuracy = safe_divide("count_if(label = predicted_label)", "count(*)")
    return aggregate(
        predictions,
        by,
        examples="count(*)",
        **extra_aggs,
        accuracy=accuracy,
        precision=safe_divide(" + ".join(precision_terms), "count(*)"),
        # Support-weighted recall equals accuracy because the per-class denominators cancel.
        recall=accuracy,
        f1=safe_divide(" + ".join(f1_terms), "count(*)"),
    )


def route_training_outputs(outputs: DataFrame) -> DataFrame:
    """Route external training outputs by their logits and drop duplicate rows."""
    routed_df = route_from_logits(outputs).withColumnRenamed("domain_label", "label")
    predictions_df = routed_df.select(
        *_EXAMPLE_KEY, "label", "predicted_label", "domain", "confidence"
    )
    return predictions_df.distinct()


def compute_router_epoch_metrics(outputs: DataFrame) -> DataFrame:
    """Compute per-epoch metrics for an external router.

    `is_best` flags the epoch with the highest accuracy; ties go to the earliest epoch.
    """
    epoch_metrics_df = compute_classification_metrics(
        route_training_outputs(outputs).filter("predicted_label IS NOT NULL"), ["epoch"]
    )
    return derive(
        epoch_metrics_df,
        is_best="row_number() OVER (ORDER BY accuracy DESC, epoch) = 1",
    )


def compute_domain_weighted_loss(
    outputs: DataFrame, mental_health_weight: float = MENTAL_HEALTH_LOSS_WEIGHT
) -> DataFrame:
    """Compute the domain-weighted and unweighted mean token loss per epoch.

    The mean covers all token positions, including masked ones. Examples with a non-finite loss
    are skipped. Loss arrays are summed before deduplication to avoid shuffling them.
    """
    losses_df = with_columns_no_pushdown(
        outputs,
        loss="aggregate(token_loss, 0D, (total, loss) -> total + coalesce(loss, 0D))",
        size="size(token_loss)",
        weight=f"if(domain_label = 0, {literal(mental_health_weight)}, 1D)",
    )
    valid_df = losses_df.filter(is_finite("loss")).select(
        *_EXAMPLE_KEY, "loss", "size", "weight"
    )
    return aggregate(
        valid_df.dropDuplicates(_EXAMPLE_KEY),
        by=["epoch"],
        examples="count(*)",
        positions="sum(size)",
        weighted_loss="try_divide(sum(weight * loss), sum(size))",
        plain_loss="try_divide(sum(loss), sum(size))",
    )
