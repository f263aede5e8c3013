"""Generate responses for a table of user queries and log the results."""

from pyspark.sql import DataFrame

from carecorpus.models import LanguageModel, Model
from carecorpus.operators.completions import CompletionSource
from carecorpus.operators.guardrails import Guardrails, deduplicate_queries, respond
from carecorpus.plans.generation import build_requests, resume_generation
from carecorpus.sources.attempts import AttemptStore
from carecorpus.sources.sinks import new_run

RESPONSE_COLUMNS = (
    "domain",
    "confidence",
    "status",
    "body",
    "notice",
    "response",
    "safety_applied",
)


def respond_batch(
    queries: DataFrame, source: CompletionSource, guardrails: Guardrails, output: str
) -> DataFrame:
    """Write and return the `log` table with the response or error for each distinct valid query."""
    responses = respond(deduplicate_queries(queries), source, guardrails)
    log_df = responses.select(
        "query_id", "query_text", "prompt", *RESPONSE_COLUMNS, "error"
    )
    with new_run(queries.sparkSession, output) as run:
        return run.write_table("log", log_df)


def generate_completions(
    queries: DataFrame, model: Model[LanguageModel], guardrails: Guardrails, output: str
) -> DataFrame:
    """Write and return the `completions` table with the raw model output or error for each query.

    Pass the result to `source_from_attempts` to rerun guardrails without repeating inference.
    Attempts are persisted incrementally under `output` and a rerun submits only unanswered
    requests, so use a different output directory when the model or prompts change.
    """
    store = AttemptStore(queries.sparkSession, f"{output}/attempts")
    results_df = resume_generation(build_requests(guardrails, queries), model, store)
    completions_df = results_df.selectExpr(
        "request_id AS query_id", "attempts", "completion", "error"
    )
    with new_run(queries.sparkSession, output) as run:
        return run.write_table("completions", completions_df)
