"""Compute and summarize the six evaluation metrics for generated responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carecorpus.constants import DOMAINS
from carecorpus.frames import aggregate, with_columns_no_pushdown, derive
from carecorpus.functions.cleanup import clean_reply
from carecorpus.functions.templates import reply_of
from carecorpus.operators.empathy import score_empathy
from carecorpus.operators.overlap_scores import (
    compare_answers,
    score_bleu,
    score_keyword_f1,
    score_rouge1,
)
from carecorpus.operators.sampling import take_first

OVERLAP_SCORES = ("bleu", "rouge", "precision", "recall", "f1")
SCORE_COLUMNS = ("empathy", *OVERLAP_SCORES)
MANUAL_REVIEW_SIZE = 100
MANUAL_REVIEW_COLUMNS = (
    "sample_id",
    "sample_index",
    "question",
    "generated_response",
    "reference_answer",
    "domain",
    *SCORE_COLUMNS,
)

_AGG_FUNCTIONS = {"mean": "avg", "std": "stddev_pop", "count": "count"}
_SCORE_AGGS = {
    f"{score}_{name}": f"coalesce({function}(`{score}`), 0)"
    for score in SCORE_COLUMNS
    for name, function in _AGG_FUNCTIONS.items()
}

_IS_ANSWERED = "generated_response IS NOT NULL"
_DOMAIN_COUNT_AGGS = {
    **{
        domain: f"count_if({_IS_ANSWERED} AND domain = '{domain}')"
        for domain in DOMAINS
    },
    "general": f"count_if({_IS_ANSWERED} AND (domain IN {DOMAINS}) IS NOT TRUE)",
}
_FAILED_COUNT_AGG = f"count_if(NOT {_IS_ANSWERED})"


def score_overlaps(samples: DataFrame) -> DataFrame:
    """Add the five overlap scores, `success` and `error`.

    Samples with a null `generated_response` are marked as failed and score 0.
    """
    error = f"if({_IS_ANSWERED}, NULL, 'No response was generated')"
    return (
        compare_answers(derive(samples, success=_IS_ANSWERED, error=error))
        .transform(score_bleu)
        .transform(score_rouge1)
        .transform(score_keyword_f1)
        .select(*samples.columns, "success", *OVERLAP_SCORES, "error")
    )


def score_responses(samples: DataFrame, ratings: DataFrame | None = None) -> DataFrame:
    """Add all six scores. Ratings are joined last so unused text columns can be pruned first."""
    return score_empathy(score_overlaps(samples), ratings)


def summarize_evaluation(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one wide row per group with each score's mean, population stddev and count, plus
    failed and per-domain answered counts. Null scores are ignored; empty aggregates are 0.
    """
    return aggregate(
        scored, by, **_SCORE_AGGS, failed=_FAILED_COUNT_AGG, **_DOMAIN_COUNT_AGGS
    )


def summarize_metrics(
    scored: DataFrame, by: Sequence[str] = ("run_name",)
) -> DataFrame:
    """Unpivot the score statistics of `summarize_evaluation` to one row per group and `metric`."""
    stack_args = ", ".join(
        f"'{name}', {name}_mean, {name}_std, {name}_count" for name in SCORE_COLUMNS
    )
    return aggregate(scored, by, **_SCORE_AGGS).selectExpr(
        *by,
        f"stack({len(SCORE_COLUMNS)}, {stack_args}) AS (metric, score_mean, score_std, score_count)",
    )


def compute_domain_distribution(
    samples: DataFrame, by: Sequence[str] = ("run_name",)
) -> DataFrame:
    """Count each group's failed samples and its answered samples by domain (`general` if unknown)."""
    return aggregate(samples, by, **_DOMAIN_COUNT_AGGS, failed=_FAILED_COUNT_AGG)


def sample_for_manual_review(
    samples: DataFrame, by: Sequence[str] = (), size: int = MANUAL_REVIEW_SIZE
) -> DataFrame:
    """Take the first `size` samples of each group, then drop failed ones without replacing them."""
    return take_first(samples, "sample_id", size, by).filter(_IS_ANSWERED)


def compute_judge_agreement(
    samples: DataFrame, ratings: DataFrame, by: Sequence[str] = ("run_name",)
) -> DataFrame:
    """Count each group's valid judge ratings and measure their agreement with the lexicon score."""
    rated = score_empathy(samples, ratings).filter("method IS NOT NULL")
    paired_scores = rated.selectExpr(
        *by,
        "if(method = 'judge', empathy, NULL) AS judge",
        "if(method = 'judge', lexicon_empathy, NULL) AS lexicon",
    )
    has_variance = "min(judge) < max(judge) AND min(lexicon) < max(lexicon)"
    pearson = (
        "try_divide(covar_pop(judge, lexicon), stddev_pop(judge) * stddev_pop(lexicon))"
    )
    return aggregate(
        paired_scores,
        by,
        judged="count(judge)",
        fallbacks="count_if(judge IS NULL)",
        judge_mean="avg(judge)",
        lexicon_mean="avg(lexicon)",
        mean_abs_difference="avg(abs(judge - lexicon))",
        correlation=f"if({has_variance}, {pearson}, NULL)",
    )


def measure_cleanup_effect(
    samples: DataFrame, by: Sequence[str] = ("run_name",)
) -> DataFrame:
    """Count the responses that cleanup changes per group, with mean BLEU and F1 before and after."""
    cleaned = with_columns_no_pushdown(
        samples.filter(_IS_ANSWERED),
        cleaned=clean_reply(reply_of("generated_response")),
    )
    # Unchanged responses are scored once and count toward both the before and after means.
    versions = cleaned.selectExpr(
        *by,
        "reference_answer",
        "cleaned != generated_response AS is_changed",
        "posexplode(array_distinct(array(generated_response, cleaned)))"
        " AS (step, generated_response)",
    )
    before_filter = "FILTER (WHERE step = 0)"
    after_filter = "FILTER (WHERE step = int(is_changed))"
    return aggregate(
        score_keyword_f1(score_bleu(compare_answers(versions))),
        by,
        samples="count_if(step = 0)",
        changed="count_if(step = 1)",
        emptied="count_if(step = 1 AND generated_response = '')",
        bleu_before=f"avg(bleu) {before_filter}",
        bleu_after=f"avg(bleu) {after_filter}",
        f1_before=f"avg(f1) {before_filter}",
        f1_after=f"avg(f1) {after_filter}",
    )
