"""Domain routing queries based on keywords, a trained router or an external router's logits."""

from pyspark.sql import DataFrame, SparkSession

from carecorpus.constants import TRAIN
from carecorpus.operators import keyword_weights, model_metrics, records, routing
from carecorpus.operators.guardrails import filter_answerable
from carecorpus.operators.router_model import Router, try_load_router
from carecorpus.plans import router
from carecorpus.sources.tables import Tables
from carecorpus.storage import new_work_folder


def train_and_reload_router(tables: Tables) -> Router | None:
    """Train a router on the stored records, save it and reload it."""
    output_dir = new_work_folder(tables.spark, "router")
    router.train_router(tables.lines(), output_dir)
    return try_load_router(tables.spark, output_dir)


def routing_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled questions used to train and test the router."""
    return records.build_routing_examples(Tables(spark, data_dir).lines())


def route_by_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's keyword scores and predicted domain."""
    routed_df = routing.route_by_keywords(
        Tables(spark, data_dir).read("chat_queries", spread=True)
    )
    columns = "query_id", "mental_score", "medical_score", "domain", "confidence"
    return routed_df.select(*columns).distinct()


def keyword_router_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the keyword router's classification metrics for each split."""
    return model_metrics.compute_classification_metrics(
        routing.route_by_keywords(routing_examples(spark, data_dir), "question"),
        by=["split"],
        ties="count_if(undecided)",
        mental_as_medical="count_if(label = 0 AND predicted_label = 1)",
        medical_as_mental="count_if(label = 1 AND predicted_label = 0)",
    )


def fit_keyword_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each routing keyword's weight for predicting the medical domain on the train split."""
    train_df = records.filter_splits(routing_examples(spark, data_dir), TRAIN)
    return keyword_weights.fit_keyword_weights(train_df)


def train_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a router; return its predictions for the validation and test examples."""
    results = router.train_router(
        Tables(spark, data_dir).lines(), new_work_folder(spark, "router")
    )
    return results.held_out.select(
        "line_id", "split", "label", "predicted_label", "confidence"
    )


def train_router_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a router; return per-epoch validation metrics and best-epoch test metrics."""
    output_dir = new_work_folder(spark, "router")
    return router.train_router(Tables(spark, data_dir).lines(), output_dir).metrics


def compare_router_weightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-epoch validation accuracy with and without IDF weighting."""
    output_dir = new_work_folder(spark, "router")
    return router.train_router(Tables(spark, data_dir).lines(), output_dir).candidates


def route_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each answerable query both by keywords and by a trained, saved and reloaded router."""
    tables = Tables(spark, data_dir)
    queries_df = filter_answerable(tables.read("chat_queries", spread=True))
    keyword_routed_df = routing.route_by_keywords(queries_df).selectExpr(
        "query_id",
        "query_text",
        "domain AS keyword_domain",
        "confidence AS keyword_confidence",
    )
    routed_df = routing.route(keyword_routed_df, router=train_and_reload_router(tables))
    columns = "query_id", "domain", "confidence", "keyword_domain", "keyword_confidence"
    return routed_df.select(*columns).distinct()


def route_from_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each example's domain and confidence from an external router's logits."""
    routed_df = model_metrics.route_training_outputs(
        Tables(spark, data_dir).read("validation_outputs")
    )
    return routed_df.select("example_id", "epoch", "domain", "confidence")


def router_epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an external router's validation metrics per epoch and flag the best epoch."""
    return model_metrics.compute_router_epoch_metrics(
        Tables(spark, data_dir).read("validation_outputs")
    )
