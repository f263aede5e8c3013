"""Detect data leakage between an export's train split and its validation and test splits.

Pairs are deduplicated before redaction and split at the row level. A question with two answers, or
two pairs that become identical after redaction, can therefore appear in both the training and
held-out data and inflate evaluation scores.
"""

from pyspark.sql import DataFrame

from carecorpus.constants import SPLITS, TEST, TRAIN, VALIDATION
from carecorpus.frames import aggregate, derive
from carecorpus.functions.sql import Sql, literal
from carecorpus.functions.text import collapse_space, digest
from carecorpus.operators.records import (
    extract_question_answer,
    filter_valid_records,
    filter_splits,
)
from carecorpus.operators.skew import keep_latest_version, salted_join
from carecorpus.storage import materialize

# Ordered from most to least severe.
LEAK_TYPES = ("pair", "question", "answer")
NO_LEAK = "none"
ROWS_PER_SALT = 1_000_000

_RECORD_COLUMNS = ["line_id", "split", "source"]
_JOIN_KEY = ["grade", "key"]


def find_leaks(lines: DataFrame, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Return each held-out record in the parsed lines with its most severe `leak` type.

    - `pair`: a train record has exactly the same question and answer.
    - `question`, `answer`: a train record has the same text, ignoring case and whitespace.
    - `none`: no match. Empty or null texts never match, nor do pairs that contain one.

    `train_copies` counts the train records matching that leak type, and `train_line_id` is the
    first of them. The input is read once and texts are shuffled only as digests. Hot keys are
    handled by partial aggregation on the train side and by salting on the held-out side.
    """
    pair_digest = f"if(usable, {digest('concat(length(question), chr(32), question, answer)')}, NULL)"
    keys_expr = f"array({pair_digest}, {_normalized_digest('question')}, {_normalized_digest('answer')}) AS keys"
    records = extract_question_answer(
        filter_splits(filter_valid_records(lines), *SPLITS)
    )
    digests = materialize(
        records.selectExpr(*_RECORD_COLUMNS, keys_expr), "record-digests"
    )
    keys = digests.selectExpr(
        *_RECORD_COLUMNS, "posexplode(keys) AS (grade, key)"
    ).filter("key IS NOT NULL")

    train_aggs = {"train_copies": "count(*)", "train_line_id": "min(line_id)"}
    train_stats = aggregate(filter_splits(keys, TRAIN), _JOIN_KEY, **train_aggs)
    matches = salted_join(
        filter_splits(keys, VALIDATION, TEST),
        train_stats,
        _JOIN_KEY,
        "line_id",
        rows_per_salt,
    )
    held_out = filter_splits(digests, VALIDATION, TEST).select(_RECORD_COLUMNS)
    no_leak_defaults = derive(
        held_out, grade=literal(len(LEAK_TYPES)), train_copies="0L"
    )
    candidates = matches.drop("key").unionByName(
        no_leak_defaults, allowMissingColumns=True
    )
    return keep_latest_version(candidates, _RECORD_COLUMNS, "-grade").selectExpr(
        *_RECORD_COLUMNS,
        f"{literal([*LEAK_TYPES, NO_LEAK])}[grade] AS leak",
        *train_aggs,
    )


def summarize_leaks(leaks: DataFrame) -> DataFrame:
    """Return record counts, leak counts by type and the leak-free fraction per split and source."""
    return aggregate(
        leaks,
        ["split", "source"],
        records="count(*)",
        **{f"{leak}_leaks": f"count_if(leak = {literal(leak)})" for leak in LEAK_TYPES},
        unseen_share=f"count_if(leak = {literal(NO_LEAK)}) / count(*)",
    )


def _normalized_digest(text: Sql) -> Sql:
    return f"if({text} = '', NULL, {digest(collapse_space(f'lower({text})'))})"
