"""Generate responses to the test questions and score them against the reference answers."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from carecorpus.constants import TEST
from carecorpus.frames import derive
from carecorpus.functions.sql import literal
from carecorpus.models import LanguageModel, Model
from carecorpus.operators.completions import CompletionSource
from carecorpus.operators.empathy import run_judge, parse_judge_replies, score_empathy
from carecorpus.operators.evaluation import (
    MANUAL_REVIEW_COLUMNS,
    MANUAL_REVIEW_SIZE,
    summarize_evaluation,
    sample_for_manual_review,
    score_overlaps,
)
from carecorpus.operators.guardrails import Guardrails, respond
from carecorpus.operators.records import (
    build_evaluation_samples,
    flag_unanswered,
    filter_splits,
    get_skipped_lines,
    store_records,
)
from carecorpus.operators.sampling import take_first
from carecorpus.operators.screening import (
    FLAG_COLUMNS,
    screen_responses,
    summarize_screening,
)
from carecorpus.policy import SitePolicy
from carecorpus.session import run_concurrently
from carecorpus.sources.sinks import current_timestamp, new_run
from carecorpus.storage import materialize


class EvaluationResults(NamedTuple):
    """The single-row summary and per-sample scores written by an evaluation run."""

    summary: DataFrame
    scores: DataFrame


def evaluate_model(
    lines: DataFrame,
    source: CompletionSource,
    guardrails: Guardrails,
    output: str,
    judge: DataFrame | Model[LanguageModel] | None = None,
    limit: int | None = None,
    review_size: int = MANUAL_REVIEW_SIZE,
) -> EvaluationResults:
    """Evaluate a model and write `scores`, `summary`, `manual_review` and the `skipped` lines.

    Samples are the test records in the parsed `lines` (the first `limit`, if set), keyed by
    `line_id`. A failed sample scores 0 and does not fail the job. Empathy is rated by `judge`,
    either a DataFrame from `get_latest_judge_ratings` or a model. Samples without a rating fall
    back to phrase matching.
    """
    spark = lines.sparkSession
    lines = store_records(filter_splits(lines, TEST), [TEST], "test-lines")
    skipped_df = get_skipped_lines(flag_unanswered(lines))
    samples = build_evaluation_samples(lines)
    if limit is not None:
        num_partitions = spark.sparkContext.defaultParallelism
        samples = take_first(samples, "line_id", limit).repartition(
            num_partitions, "line_id"
        )

    queries = samples.withColumnsRenamed(
        {"line_id": "query_id", "question": "query_text"}
    )
    responses = respond(queries, source, guardrails).selectExpr(
        "query_id AS sample_id",
        "query_text AS question",
        "response AS generated_response",
        "reference_answer",
        "source",
        "domain",
        "confidence",
        "body",
    )
    ratings = judge
    if isinstance(judge, Model):
        # Materialize so the judge rates the same responses that are scored, not regenerated ones.
        responses = materialize(responses, "answered")
        ratings = parse_judge_replies(run_judge(responses, guardrails.policy, judge))

    with new_run(spark, output) as run:
        # Join ratings first, while the rows retain the partitioning used for their completions.
        scores_df = run.write_table(
            "scores", score_overlaps(score_empathy(responses, ratings))
        )
        metrics_df = derive(
            summarize_evaluation(scores_df), timestamp=literal(current_timestamp())
        )
        review_df = sample_for_manual_review(scores_df, size=review_size)
        summary_df, *_ = run_concurrently(
            spark,
            lambda: run.write_report("summary", metrics_df),
            lambda: run.write_report(
                "manual_review", review_df.select(*MANUAL_REVIEW_COLUMNS)
            ),
            lambda: run.write_report("skipped", skipped_df),
        )
    return EvaluationResults(summary_df.drop("timestamp"), scores_df)


def generate_judge_replies(
    samples: DataFrame, policy: SitePolicy, judge: Model[LanguageModel], output: str
) -> DataFrame:
    """Write and return `judge_replies`, with a reply or error for each mental-health response.

    Pass the result to `parse_judge_replies` to rerun scoring without paying for more judge calls.
    """
    with new_run(samples.sparkSession, output) as run:
        return run.write_table("judge_replies", run_judge(samples, policy, judge))


def queue_for_review(samples: DataFrame, policy: SitePolicy, output: str) -> DataFrame:
    """Write and return the `review_queue` of flagged responses, and write a per-run `summary`.

    The screening rules are evaluated once, and text is stored only for queued samples.
    """
    text_exprs = {
        name: f"if(queued, {name}, NULL)" for name in ("question", "generated_response")
    }
    columns = "sample_id", "run_name", "domain", *text_exprs, *FLAG_COLUMNS
    flagged_df = derive(screen_responses(samples, policy), **text_exprs)
    screened_df = materialize(
        flagged_df.select(*columns, "screened", "queued"), "screened"
    )
    with new_run(samples.sparkSession, output) as run:
        queue_df, _ = run_concurrently(
            run.spark,
            lambda: run.write_report(
                "review_queue", screened_df.filter("queued").select(*columns)
            ),
            lambda: run.write_report("summary", summarize_screening(screened_df)),
        )
    return queue_df
