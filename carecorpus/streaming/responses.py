"""Generate responses from a stream of queries or a stream of model completion attempts.

The static side of each join is materialized once, bucketed by the join key, so a batch shuffles
only its own rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carecorpus.operators.completions import (
    CompletionSource,
    already_completed,
    source_from_attempts,
    get_latest_attempts,
)
from carecorpus.operators.guardrails import (
    Guardrails,
    filter_answerable,
    deduplicate_queries,
    respond,
)
from carecorpus.plans.responses import RESPONSE_COLUMNS
from carecorpus.sources.schemas import TABLE_SCHEMAS
from carecorpus.storage import materialize_by_key
from carecorpus.streaming.feeds import Feed, Schedule
from carecorpus.streaming.keyed_table import KeyedTable

_RESPONSE_SCHEMA = (
    "domain string, confidence double, status string, body string, notice string,"
    " response string, safety_applied boolean, error string"
)


def prepare_completion_source(
    completions_df: DataFrame, origin: str = "chat"
) -> CompletionSource:
    """Materialize the latest attempt for each query as a completion source for a stream."""
    latest_df = get_latest_attempts(completions_df, origin)
    return source_from_attempts(materialize_by_key(latest_df, "query_id", "attempts"))


def start_response_log(
    spark: SparkSession,
    query_feed: Feed,
    source: CompletionSource,
    guardrails: Guardrails,
    output: str,
    config: Schedule,
) -> StreamingQuery:
    """Append each incoming answerable query to a log, along with its response or error.

    Each delivered row is answered independently, so the stream is stateless and accepts late rows.
    """
    queries_df = query_feed.read(spark, "chat_queries")
    responses_df = respond(filter_answerable(queries_df), source, guardrails)
    return config.append(
        responses_df.select(*queries_df.columns, *RESPONSE_COLUMNS, "error"), output
    )


def read_response_log(spark: SparkSession, output: str) -> DataFrame:
    """Read the log entries committed by `start_response_log`."""
    return spark.read.schema(
        f"{TABLE_SCHEMAS['chat_queries']}, {_RESPONSE_SCHEMA}"
    ).parquet(output)


def response_table(output: str) -> KeyedTable:
    """Return the table that holds the response for each query's latest attempt."""
    schema = f"query_id bigint, completion_id bigint, {_RESPONSE_SCHEMA}"
    return KeyedTable(output, schema, ["query_id"], "completion_id")


def start_response_upserts(
    completion_feed: Feed,
    queries_df: DataFrame,
    guardrails: Guardrails,
    output: str,
    config: Schedule,
    origin: str = "chat",
) -> StreamingQuery:
    """Upsert the response for each incoming attempt into `response_table`.

    Attempts may arrive out of order. Attempts for unknown or unanswerable queries are ignored.
    """
    deduped_df = deduplicate_queries(queries_df.select("query_id", "query_text"))
    query_texts_df = materialize_by_key(deduped_df, "query_id", "queries")

    def upsert_batch(batch_df: DataFrame) -> None:
        attempts_df = get_latest_attempts(batch_df, origin).join(
            query_texts_df, "query_id"
        )
        response_table(output).upsert(
            respond(attempts_df, already_completed, guardrails)
        )

    return config.update(
        completion_feed.read(queries_df.sparkSession, "completions"), upsert_batch
    )
