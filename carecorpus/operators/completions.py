"""Get a language model completion for each prompt, from stored attempts or by running the model."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from carecorpus.frames import aggregate, derive
from carecorpus.functions.batches import map_batches, cache_per_worker
from carecorpus.functions.sql import literal
from carecorpus.functions.templates import reply_of
from carecorpus.models import LanguageModel, Model

CompletionSource = Callable[[DataFrame], DataFrame]
"""Adds `attempts`, `completion` and `error` to rows that have a `query_id` and a `prompt`."""

_OUTCOME_TYPE = pa.struct({"completion": pa.string(), "error": pa.string()})


def get_latest_attempts(completions: DataFrame, origin: str) -> DataFrame:
    """Return the latest attempt and number of `attempts` per request (`query_id`) from `origin`.

    The latest attempt is used even if it failed and an earlier one succeeded.
    """
    attempts = completions.filter(f"origin = {literal(origin)}")
    per_request = aggregate(
        attempts.withColumnRenamed("request_id", "query_id"),
        by=["query_id"],
        attempts="count(*)",
        latest="max_by(struct(completion_id, completion, error), completion_id)",
    )
    return per_request.select("query_id", "attempts", "latest.*")


def source_from_attempts(latest_attempts: DataFrame) -> CompletionSource:
    """Return a source that left-joins each query to the output of `get_latest_attempts`."""
    return lambda prompts: prompts.join(latest_attempts, "query_id", "left").fillna(
        {"attempts": 0}
    )


def already_completed(prompts: DataFrame) -> DataFrame:
    """Pass-through source for queries that already include their latest attempt."""
    return prompts


def source_from_model(model: Model[LanguageModel]) -> CompletionSource:
    """Return a source that runs batch inference with `model`, recording failures per row."""
    get_model = cache_per_worker(model.load)

    def complete_prompts(prompts: pa.Array) -> pa.Array:
        return pa.array(
            _complete_batch(get_model(), prompts.to_pylist()), _OUTCOME_TYPE
        )

    def run_inference(prompts: DataFrame) -> DataFrame:
        # Sampling is random and expensive, so the optimizer must not reorder or duplicate the call.
        outcome = map_batches(
            complete_prompts,
            "completion string, error string",
            "prompt",
            batch_rows=model.batch_size,
            deterministic=False,
        )
        completed = prompts.withColumn("_outcome", outcome)
        return completed.selectExpr(
            "* EXCEPT (_outcome)", "1L AS attempts", "_outcome.*"
        )

    return run_inference


def attach_completions(prompts: DataFrame, source: CompletionSource) -> DataFrame:
    """Add `status` (`ok`, `failed` or `missing`), the `reply` if ok, and the `error` if failed."""
    return derive(
        source(prompts),
        status="if(attempts = 0, 'missing', nvl2(completion, 'ok', 'failed'))",
        reply=reply_of("completion"),
        error="nvl2(completion, NULL, error)",
    ).drop("completion")


def _complete_batch(
    model: LanguageModel, prompts: list[str]
) -> list[tuple[str | None, str | None]]:
    """Run the model on a batch, recursively bisecting on error to isolate the failing prompts."""
    try:
        completions = model(prompts)
        return [
            _outcome(completion)
            for _, completion in zip(prompts, completions, strict=True)
        ]
    except Exception as error:
        if len(prompts) == 1:
            return [(None, f"{type(error).__name__}: {error}")]
    mid = len(prompts) // 2
    return _complete_batch(model, prompts[:mid]) + _complete_batch(model, prompts[mid:])


def _outcome(completion: object) -> tuple[str | None, str | None]:
    if not isinstance(completion, str):
        return (
            None,
            f"TypeError: the model returned {type(completion).__name__}, not str",
        )
    # Replace lone surrogates, which cannot be stored as UTF-8.
    return completion.encode(errors="replace").decode(), None
