"""Convert pairs to fine-tuning records, and parsed record lines back to pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from carecorpus.constants import COUNSELLING_SOURCE, DOMAINS, TEST
from carecorpus.frames import with_columns_no_pushdown, derive
from carecorpus.functions.sql import is_in, literal
from carecorpus.functions.templates import (
    RECORD_TEMPLATE,
    render_template,
    has_answer,
    record_answer,
    record_question,
)
from carecorpus.storage import materialize


def to_finetune_records(pairs: DataFrame, timestamp: str) -> DataFrame:
    """Build one fine-tuning record per pair, keeping its assigned split.

    `timestamp` is the run timestamp, so that reruns produce identical files.
    """
    return pairs.selectExpr(
        "row_id",
        f"{render_template(RECORD_TEMPLATE, question='question', answer='answer')} AS text",
        "source",
        f"{literal(timestamp)} AS timestamp",
        "struct(length(question) AS question_length, length(answer) AS answer_length) AS metadata",
        "split",
    )


def filter_valid_records(lines: DataFrame) -> DataFrame:
    """Return the parsed lines that are valid records."""
    return lines.filter("status = 'ok'")


def get_skipped_lines(lines: DataFrame) -> DataFrame:
    """Return the line ID, split and status of each parsed line that is not a valid record."""
    return lines.filter("status != 'ok'").select("line_id", "split", "status")


def flag_unanswered(lines: DataFrame) -> DataFrame:
    """Set `status` to `unanswered` for records without an answer marker."""
    return derive(lines, status=f"if(NOT {has_answer('text')}, 'unanswered', status)")


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows that belong to the given splits."""
    return df.filter(is_in("split", splits))


def store_records(
    lines: DataFrame, required_splits: Sequence[str], name: str
) -> DataFrame:
    """Materialize parsed lines, raising `ValueError` if a required split has no valid records."""
    observation = Observation()
    split_counts = [
        f"count_if(status = 'ok' AND split = {literal(s)}) AS `{s}`"
        for s in required_splits
    ]
    materialized_df = materialize(
        lines.observe(observation, *map(F.expr, split_counts)), name
    )
    if missing_splits := [
        split for split in required_splits if not observation.get[split]
    ]:
        raise ValueError(f"No record in split {', '.join(missing_splits)}")
    return materialized_df


def label_domain(
    df: DataFrame, mental_health_sources: Sequence[str] = (COUNSELLING_SOURCE,)
) -> DataFrame:
    """Add `domain` and its class `label`; unlisted sources default to the medical domain."""
    label = f"if({is_in('source', mental_health_sources)}, 0, 1)"
    return derive(df, domain=f"{literal(DOMAINS)}[{label}]", label=label)


def extract_question_answer(lines: DataFrame) -> DataFrame:
    """Parse `text` into `question` and `answer`; a marker embedded in either truncates it.

    Drops `text` and adds `usable`, which flags the lines suitable for training: valid records
    with a non-empty question and answer.
    """
    parsed_df = with_columns_no_pushdown(
        lines, question=record_question("text"), answer=record_answer("text")
    )
    return derive(
        parsed_df, usable="status = 'ok' AND question != '' AND answer != ''"
    ).drop("text")


def recover_pairs(lines: DataFrame) -> DataFrame:
    """Return domain-labelled pairs from the records with a non-empty question and answer."""
    return label_domain(extract_question_answer(lines).filter("usable").drop("usable"))


def build_routing_examples(lines: DataFrame) -> DataFrame:
    """Return each valid record's question and label, even if its question or answer is empty."""
    question_expr = f"{record_question('text')} AS question"
    return label_domain(filter_valid_records(lines)).selectExpr(
        "line_id", "split", question_expr, "label"
    )


def build_evaluation_samples(lines: DataFrame) -> DataFrame:
    """Return `question` and `reference_answer` for the test records with an answer marker."""
    answered_df = extract_question_answer(
        filter_valid_records(flag_unanswered(filter_splits(lines, TEST)))
    )
    return answered_df.selectExpr(
        "line_id", "question", "answer AS reference_answer", "source"
    )
