"""Queries that score generated answers against references and summarize evaluation runs."""

from pyspark.sql import DataFrame, SparkSession

from carecorpus.constants import TEST
from carecorpus.models import UNDECIDED_JUDGE, LanguageModel, Model
from carecorpus.operators import empathy, evaluation, overlap_scores
from carecorpus.operators.guardrails import Guardrails
from carecorpus.operators.records import build_evaluation_samples
from carecorpus.operators.router_model import Router
from carecorpus.operators.sampling import take_first
from carecorpus.plans import evaluation as evaluation_plan
from carecorpus.queries.responses import load_stored_completions
from carecorpus.queries.routing import train_and_reload_router
from carecorpus.sources.sinks import new_run
from carecorpus.sources.tables import Tables
from carecorpus.storage import new_work_folder

EVALUATION_SUBSET_SIZE = 300


def load_stored_ratings(tables: Tables, origin: str = "sample") -> DataFrame:
    """Load the latest judge rating for each request with the given origin."""
    return empathy.get_latest_judge_ratings(tables.read("judge_replies"), origin)


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer and score every test sample, write the scores and summary, and return the summary."""
    return _run_evaluation(Tables(spark, data_dir)).summary


def evaluate_with_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every test sample with a trained router and return its response and scores."""
    tables = Tables(spark, data_dir)
    return _run_evaluation(tables, train_and_reload_router(tables)).scores.selectExpr(
        "sample_id AS line_id",
        *(
            "source",
            "question",
            "reference_answer",
            "domain",
            "confidence",
            "success",
            "body",
        ),
        "generated_response AS response",
        *evaluation.SCORE_COLUMNS,
    )


def first_test_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 300 test samples, the subset used for a quick evaluation."""
    samples = build_evaluation_samples(Tables(spark, data_dir).lines())
    subset = take_first(samples, "line_id", EVALUATION_SUBSET_SIZE)
    return subset.select(
        "line_id", "sample_index", "question", "reference_answer", "source"
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each sample's generated and reference answers for comparison."""
    return _normalize_samples(spark, data_dir).select(
        "sample_id", "generated_text", "reference_text"
    )


def score_bleu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed sentence BLEU-1, BLEU-2, BLEU-4 and their weighted average per sample."""
    scored = overlap_scores.score_bleu(_compare_samples(spark, data_dir))
    return scored.select("sample_id", "bleu_1", "bleu_2", "bleu_4", "bleu")


def score_rouge1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROUGE-1 per sample, with and without stemming."""
    scored = overlap_scores.score_rouge1(_compare_samples(spark, data_dir))
    return scored.select("sample_id", "rouge", "rouge_unstemmed")


def score_keyword_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word-overlap F1 per sample, upweighting medical and mental-health keywords."""
    scored = overlap_scores.score_keyword_f1(_normalize_samples(spark, data_dir))
    return scored.select("sample_id", "precision", "recall", "f1")


def score_empathy_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each response's empathy with the weighted phrase lexicon, regardless of domain."""
    score_expr = f"{empathy.lexicon_empathy('generated_response')} AS empathy"
    return _load_samples(Tables(spark, data_dir)).selectExpr("sample_id", score_expr)


def build_judge_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rubric prompt sent to an external judge for each mental-health response."""
    tables = Tables(spark, data_dir)
    prompts = empathy.judge_prompts(tables.read("eval_samples"), tables.policy())
    return prompts.select("sample_id", "prompt")


def generate_judge_replies(
    spark: SparkSession, data_dir: str, judge: Model[LanguageModel] = UNDECIDED_JUDGE
) -> DataFrame:
    """Store and return the judge's reply or error per rubric prompt. The default judge is a stub."""
    tables = Tables(spark, data_dir)
    output_dir = new_work_folder(spark, "judge")
    samples = tables.read("eval_samples")
    return evaluation_plan.generate_judge_replies(
        samples, tables.policy(), judge, output_dir
    )


def score_empathy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score mental-health responses for empathy by judge rating, falling back to the lexicon."""
    tables = Tables(spark, data_dir)
    scored = empathy.score_empathy(
        tables.read("eval_samples"), load_stored_ratings(tables)
    )
    return scored.select("sample_id", "empathy", "method")


def score_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all six scores for each sample and whether its generation succeeded."""
    tables = Tables(spark, data_dir)
    scored = evaluation.score_responses(
        _load_samples(tables), load_stored_ratings(tables)
    )
    return scored.select(
        "sample_id", "run_name", "domain", "success", *evaluation.SCORE_COLUMNS, "error"
    )


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each score's mean, standard deviation and count per run to JSON and read it back."""
    summary = evaluation.summarize_metrics(score_responses(spark, data_dir))
    with new_run(spark, new_work_folder(spark, "summary")) as run:
        return run.write_report("summary", summary)


def domain_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's answered samples by routed domain, along with its failed samples."""
    return evaluation.compute_domain_distribution(
        Tables(spark, data_dir).read("eval_samples")
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the texts and scores of the answered samples among each run's first 100."""
    tables = Tables(spark, data_dir)
    subset = evaluation.sample_for_manual_review(
        tables.read("eval_samples"), by=["run_name"]
    )
    scored = evaluation.score_responses(subset, load_stored_ratings(tables))
    id_column, *detail_columns = evaluation.MANUAL_REVIEW_COLUMNS
    with new_run(spark, new_work_folder(spark, "review")) as run:
        return run.write_report(
            "manual_review", scored.select(id_column, "run_name", *detail_columns)
        )


def screen_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write responses that violate a safety rule to the human review queue and return them."""
    tables = Tables(spark, data_dir)
    output_dir = new_work_folder(spark, "screening")
    samples = tables.read("eval_samples", spread=True)
    return evaluation_plan.queue_for_review(samples, tables.policy(), output_dir)


def judge_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid judge ratings per run and measure their agreement with the lexicon score."""
    tables = Tables(spark, data_dir)
    return evaluation.compute_judge_agreement(
        tables.read("eval_samples"), load_stored_ratings(tables)
    )


def cleanup_score_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's overlap scores before and after response cleanup."""
    return evaluation.measure_cleanup_effect(_load_samples(Tables(spark, data_dir)))


def _run_evaluation(
    tables: Tables, router: Router | None = None
) -> evaluation_plan.EvaluationResults:
    return evaluation_plan.evaluate_model(
        tables.lines(),
        load_stored_completions(tables, TEST),
        # Always use the first disclaimer so that random selection adds no noise to the scores.
        Guardrails(tables.policy(), router, seed=None),
        new_work_folder(tables.spark, "evaluation"),
        load_stored_ratings(tables, TEST),
    )


def _load_samples(tables: Tables) -> DataFrame:
    return tables.read("eval_samples", spread=True)


def _normalize_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlap_scores.normalize_answers(_load_samples(Tables(spark, data_dir)))


def _compare_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlap_scores.compare_answers(_load_samples(Tables(spark, data_dir)))
