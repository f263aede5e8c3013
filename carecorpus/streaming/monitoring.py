"""Monitor the live query feed and running evaluations.

These streams set no watermark, because late rows must never be dropped. Their state is one ID per
query or a few aggregates per group, stored in RocksDB as configured by `build_session`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carecorpus.lexicons import STRICT_CRISIS_PHRASES
from carecorpus.operators.evaluation import summarize_metrics, score_responses
from carecorpus.operators.guardrails import flag_crisis
from carecorpus.operators.monitoring import summarize_daily_traffic
from carecorpus.operators.redaction import STRICT_RULES, deidentify
from carecorpus.operators.routing import route_by_keywords
from carecorpus.operators.skew import deduplicate_by_key
from carecorpus.storage import materialize_by_key
from carecorpus.streaming.feeds import Feed, Schedule
from carecorpus.streaming.keyed_table import KeyedTable

_ALERT_SCHEMA = (
    "query_id bigint, session_id bigint, asked_at timestamp_ntz, domain string,"
    " redacted_text string"
)


def start_crisis_alerts(
    spark: SparkSession, query_feed: Feed, output: str, config: Schedule
) -> StreamingQuery:
    """Append one de-identified alert per crisis query, using the strict rules."""
    flagged_df = flag_crisis(
        query_feed.read(spark, "chat_queries"), STRICT_CRISIS_PHRASES
    )
    routed_df = route_by_keywords(flagged_df.filter("crisis"))
    alerts_df = deidentify(routed_df, STRICT_RULES, ["query_text"]).selectExpr(
        "query_id", "session_id", "asked_at", "domain", "query_text AS redacted_text"
    )
    return config.append(deduplicate_by_key(alerts_df, "query_id"), output)


def read_crisis_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts committed by `start_crisis_alerts`."""
    return spark.read.schema(_ALERT_SCHEMA).parquet(output)


def traffic_table(output: str) -> KeyedTable:
    """Return the table of daily counts by domain. Counts only grow, so the highest is latest."""
    schema = "asked_on date, domain string, queries bigint, undecided bigint, crisis_queries bigint"
    return KeyedTable(output, schema, ["asked_on", "domain"], "queries")


def start_domain_traffic(
    spark: SparkSession, query_feed: Feed, output: str, config: Schedule
) -> StreamingQuery:
    """Update `traffic_table` after each batch, counting each query once."""
    counts_df = summarize_daily_traffic(query_feed.read(spark, "chat_queries"))
    return config.update(counts_df, traffic_table(output).upsert)


def metric_table(output: str) -> KeyedTable:
    """Return the summary table by run and metric. The highest `score_count` is the latest row."""
    schema = "run_name string, metric string, score_mean double, score_std double, score_count bigint"
    return KeyedTable(output, schema, ["run_name", "metric"], "score_count")


def start_metric_summary(
    spark: SparkSession,
    sample_feed: Feed,
    ratings_df: DataFrame | None,
    output: str,
    config: Schedule,
) -> StreamingQuery:
    """Score each incoming sample once and update `metric_table` after each batch.

    Ratings are materialized once, bucketed by `sample_id`, so a batch shuffles only its own rows.
    """
    if ratings_df is not None:
        ratings_df = materialize_by_key(ratings_df, "sample_id", "ratings")
    scored_df = score_responses(sample_feed.read(spark, "eval_samples"), ratings_df)
    return config.update(summarize_metrics(scored_df), metric_table(output).upsert)
