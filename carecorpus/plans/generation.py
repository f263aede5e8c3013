"""Resumable batch inference with a language model."""

import logging
from functools import reduce

from pyspark.sql import DataFrame

from carecorpus.constants import CHAT, TEST
from carecorpus.frames import aggregate, derive
from carecorpus.functions.sql import literal
from carecorpus.models import LanguageModel, Model
from carecorpus.operators.completions import (
    CompletionSource,
    source_from_attempts,
    source_from_model,
    get_latest_attempts,
)
from carecorpus.operators.guardrails import Guardrails, filter_answerable, build_prompts
from carecorpus.operators.records import build_evaluation_samples
from carecorpus.operators.routing import route
from carecorpus.operators.sampling import RandomOrder, shuffle_rows
from carecorpus.sources.attempts import AttemptStore
from carecorpus.storage import materialize

log = logging.getLogger(__name__)

REQUEST_KEY = ["origin", "request_id"]
# Prompts each core processes between commits when no chunk size is given.
PROMPTS_PER_TASK = 1_000

_MAX_ID = 2**63 - 1
# Spark's built-in time functions return a constant value for the duration of a query.
_CURRENT_TIME_EXPR = (
    "timestamp_millis(bigint(java_method('java.lang.System', 'currentTimeMillis')))"
)


def build_requests(
    guardrails: Guardrails,
    queries: DataFrame | None = None,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Build `(origin, request_id, prompt)` for answerable chat queries and all test questions."""
    request_dfs = []
    if queries is not None:
        columns = f"{literal(CHAT)} AS origin", "query_id AS request_id", "query_text"
        request_dfs.append(filter_answerable(queries).selectExpr(*columns))
    if lines is not None:
        columns = (
            f"{literal(TEST)} AS origin",
            "line_id AS request_id",
            "question AS query_text",
        )
        request_dfs.append(build_evaluation_samples(lines).selectExpr(*columns))
    if not request_dfs:
        raise ValueError("There are neither queries nor record lines to answer")
    routed_df = route(reduce(DataFrame.union, request_dfs), router=guardrails.router)
    prompts = build_prompts(routed_df, guardrails.policy, no_links=not guardrails.basic)
    return prompts.select(*REQUEST_KEY, "prompt")


def resume_generation(
    requests: DataFrame,
    model: Model[LanguageModel],
    store: AttemptStore,
    chunk_rows: int | None = None,
) -> DataFrame:
    """Make one new attempt for each pending `(origin, request_id, prompt)` request.

    `status_before` is `missing` if a request has no attempts, `failed` if its latest attempt has no
    completion, and `ok` otherwise. Attempts are committed in chunks of `chunk_rows`, with IDs above
    all stored IDs, so an interruption loses at most one chunk. Failed calls are stored with their
    error and retried on the next run. Requests are deduplicated by key, keeping `min(prompt)`.

    Returns one row per request with `status_before`, the `prompt` if it was sent, the number of
    `attempts`, and the `completion` or `error` of the latest attempt after this run.
    """
    stored_attempts = store.read()
    status_df = materialize(_with_status(requests, stored_attempts), "requests")
    pending_df = status_df.filter("status_before != 'ok'")
    if count := pending_df.count():
        last_id = stored_attempts.selectExpr("coalesce(max(completion_id), 0)").first()[
            0
        ]
        if last_id + count > _MAX_ID:
            raise ValueError("The stored completion ids leave no room for later ones")
        num_tasks = store.spark.sparkContext.defaultParallelism
        chunk_rows = chunk_rows or num_tasks * PROMPTS_PER_TASK
        numbered_df = shuffle_rows(pending_df, RandomOrder(REQUEST_KEY))
        chunked_df = derive(numbered_df, chunk=f"(position - 1) div {chunk_rows}")
        queue_df = materialize(chunked_df, "prompts", "chunk")
        for chunk, offset in enumerate(range(0, count, chunk_rows)):
            prompts = queue_df.filter(f"chunk = {chunk}").repartition(num_tasks)
            metadata = {
                "completion_id": f"{last_id}L + position",
                "finished_at": _CURRENT_TIME_EXPR,
            }
            store.append(derive(source_from_model(model)(prompts), **metadata))
            log.info(
                "Stored %d of %d new attempts", min(offset + chunk_rows, count), count
            )

    results_df = aggregate(
        store.read(),
        REQUEST_KEY,
        attempts="count(*)",
        latest="max_by(struct(completion, error), completion_id)",
    )
    return status_df.join(results_df, REQUEST_KEY).selectExpr(
        "* EXCEPT (latest)", "latest.*"
    )


def source_from_store(
    model: Model[LanguageModel],
    store: AttemptStore,
    origin: str,
    chunk_rows: int | None = None,
) -> CompletionSource:
    """Create a batch completion source that calls the model only if no completion is stored."""

    def get_completions(prompts: DataFrame) -> DataFrame:
        requests = derive(prompts, origin=literal(origin), request_id="query_id")
        resume_generation(requests, model, store, chunk_rows)
        return source_from_attempts(get_latest_attempts(store.read(), origin))(prompts)

    return get_completions


def _with_status(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Deduplicate requests and add their status. Attempt IDs and flags are shuffled, not text."""
    deduplicated_df = aggregate(requests, REQUEST_KEY, prompt="min(prompt)")
    latest_df = aggregate(
        attempts, REQUEST_KEY, ok="max_by(completion IS NOT NULL, completion_id)"
    )
    return deduplicated_df.join(latest_df, REQUEST_KEY, "left").selectExpr(
        *REQUEST_KEY,
        "nvl2(ok, if(ok, 'ok', 'failed'), 'missing') AS status_before",
        "if(ok, NULL, prompt) AS prompt",
    )
