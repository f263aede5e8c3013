"""Corpus preparation: cleaning, profiling, splitting and exporting the two sources."""

from pyspark.sql import DataFrame, SparkSession

from carecorpus.constants import PAIR_KEY
from carecorpus.operators import cleaning, grouped_split, profiling, sampling
from carecorpus.operators.records import to_finetune_records
from carecorpus.operators.redaction import DEFAULT_RULES, STRICT_RULES
from carecorpus.plans import corpus
from carecorpus.queries.deidentification import build_site_rules, load_stored_entities
from carecorpus.sources.exports import read_export
from carecorpus.sources.sinks import current_timestamp, new_run
from carecorpus.sources.tables import Tables
from carecorpus.storage import get_persistent_folder, new_work_folder

EXPORT_TIMESTAMP = "2025-04-01T00:00:00"


def prepare_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the de-identified, validated and split corpus, and write its exports and reports."""
    tables = Tables(spark, data_dir)
    settings = corpus.CorpusSettings(rules=build_site_rules(tables.policy()))
    output = new_work_folder(spark, "corpus")
    return corpus.prepare_corpus(
        tables.pairs(), output, load_stored_entities(tables), settings
    )


def summarize_cleaned_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pair counts, text lengths and redaction counts per source after cleaning."""
    pairs = Tables(spark, data_dir).pairs()
    return profiling.summarize_cleaned_pairs(corpus.clean_pairs(pairs))


def dedup_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate complete pairs by exact match, keeping the first and its occurrence count."""
    return cleaning.dedup_keep_first(Tables(spark, data_dir).pairs())


def validate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete pair's text lengths, with a rejection reason if out of bounds."""
    return cleaning.validate_pairs(_load_complete_pairs(spark, data_dir)).drop(
        "question", "answer"
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source rows by cleaning outcome: incomplete, duplicate, rejected or kept."""
    return profiling.compute_cleaning_funnel(Tables(spark, data_dir).pairs())


def first_rejected_pairs(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the first pairs in source order that fail validation after redaction, with reasons."""
    cleaned_df = corpus.clean_pairs(Tables(spark, data_dir).pairs())
    return cleaning.get_first_rejected_pairs(cleaned_df, limit)


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the statistics report for the raw complete pairs and read it back."""
    with new_run(spark, new_work_folder(spark, "statistics")) as run:
        return corpus.write_statistics(
            run, Tables(spark, data_dir).pairs(), current_timestamp()
        )


def topic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the medical source by disease to show topic skew, duplicates and missing answers."""
    return profiling.compute_group_stats(
        Tables(spark, data_dir).read("medical_pairs"), ["question_focus"]
    )


def distinct_texts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct question, answer and pair counts, per source and overall."""
    return profiling.approx_distinct_texts(Tables(spark, data_dir).pairs())


def length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate text length quantiles for choosing validation bounds."""
    return profiling.approx_length_quantiles(Tables(spark, data_dir).pairs())


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign complete pairs to an exact 80/10/10 split, stratified by source."""
    return sampling.stratified_split(
        _load_complete_pairs(spark, data_dir).select(*PAIR_KEY)
    )


def split_by_question(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split complete pairs so that no question leaks across splits, and report the split sizes."""
    questions = _load_complete_pairs(spark, data_dir).drop("answer")
    with new_run(spark, output or new_work_folder(spark, "question-split")) as run:
        split_df = run.write_table("rows", grouped_split.split_by_group(questions))
        run.write_report("split_sizes", grouped_split.split_sizes(split_df))
    return split_df


def split_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign complete medical pairs to splits with exact stratification by disease."""
    pairs = cleaning.drop_incomplete(Tables(spark, data_dir).read("medical_pairs"))
    topics = pairs.select("row_id", "question_focus")
    return sampling.stratified_split(
        topics, "question_focus", sampling.RandomOrder(["row_id"])
    )


def balance_question_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all complete medical pairs, flagging an equal number per question type as `chosen`."""
    pairs = cleaning.drop_incomplete(Tables(spark, data_dir).read("medical_pairs"))
    question_types = pairs.select("row_id", "question_type")
    order = sampling.RandomOrder(["row_id"])
    return sampling.balance_classes(
        question_types, order, "question_type", classes=None
    )


def export_finetune_jsonl(
    spark: SparkSession,
    data_dir: str,
    timestamp: str = EXPORT_TIMESTAMP,
    output: str | None = None,
) -> DataFrame:
    """Write the complete pairs as fine-tuning records per split and read them back.

    A rerun replaces the export that `read_export` reads from `output`.
    """
    split_df = sampling.stratified_split(_load_complete_pairs(spark, data_dir))
    with new_run(spark, output or get_persistent_folder(spark, "jsonl-export")) as run:
        records = run.write_records(to_finetune_records(split_df, timestamp))
    return records.select(*PAIR_KEY, "split", "text", "timestamp", "metadata.*")


def export_split_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pairs that pass length validation as CSV per split and read them back.

    A rerun replaces the export that `read_export` reads from `output`.
    """
    valid_df = cleaning.validate_pairs(_load_complete_pairs(spark, data_dir)).filter(
        "valid"
    )
    with new_run(spark, output or get_persistent_folder(spark, "csv-export")) as run:
        return run.write_csv(sampling.stratified_split(valid_df))


def read_current_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the corpus with default and then strict redaction, and return the current exports."""
    output = output or get_persistent_folder(spark, "published-corpus")
    with corpus.shared_intake(Tables(spark, data_dir).pairs()) as pairs:
        for rules in (DEFAULT_RULES, STRICT_RULES):
            settings = corpus.CorpusSettings(rules=rules)
            corpus.prepare_corpus(pairs, output, settings=settings)
    csv_df, jsonl_df = (
        read_export(spark, output, file_format).selectExpr(
            f"'{file_format}' AS format", "*"
        )
        for file_format in ("csv", "jsonl")
    )
    return csv_df.union(jsonl_df)


def _load_complete_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_incomplete(Tables(spark, data_dir).pairs())
