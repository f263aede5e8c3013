"""De-identification audit reports, with offsets, labels and counts but never redacted values."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from carecorpus.constants import PAIR_KEY
from carecorpus.frames import (
    aggregate,
    with_columns_no_pushdown,
    derive,
    create_local_df,
)
from carecorpus.functions.identifiers import count_identifiers
from carecorpus.functions.regex import find_backtracking_risk, find_pattern_error
from carecorpus.functions.sql import lookup
from carecorpus.lexicons import IDENTIFIER_PATTERNS
from carecorpus.operators.redaction import explode_spans

log = logging.getLogger(__name__)

SPAN_COLUMNS = (*PAIR_KEY, "field", "start_char", "end_char", "label")


def build_redaction_audit(redaction_plan: DataFrame) -> DataFrame:
    """Return one row per redacted span, with its placeholder and offsets in the original text."""
    redacted = explode_spans(redaction_plan, "spans").filter("placeholder IS NOT NULL")
    return redacted.select(*SPAN_COLUMNS, "placeholder")


def summarize_redactions(redaction_plan: DataFrame, mentions: DataFrame) -> DataFrame:
    """Count the spans detected, kept after overlap resolution and redacted, per source and label.

    `mentions` must hold all valid mentions, since `redaction_plan` has only those that could
    survive overlap resolution.
    """
    spans = _build_span_lineage(redaction_plan).selectExpr(
        "source",
        "label",
        "survived",
        "nvl2(placeholder, end_char - start_char, NULL) AS removed",
        "nvl2(placeholder, row_id, NULL) AS affected_row",
    )
    mention_spans = mentions.selectExpr("source", "label", "false AS survived")
    return aggregate(
        spans.unionByName(mention_spans, allowMissingColumns=True),
        by=["source", "label"],
        detected="count_if(NOT survived)",
        resolved="count_if(survived)",
        redacted="count(removed)",
        chars_removed="coalesce(sum(removed), 0)",
        rows_affected="count(DISTINCT affected_row)",
    )


def find_exposed_identifiers(redaction_plan: DataFrame) -> DataFrame:
    """Return the pattern matches left fully or partly unredacted, with `exposed_chars` and `reason`.

    The reason is `shielded` if the match survived overlap resolution but was exempt from redaction,
    and `overlapped` if it was dropped in favour of an overlapping span.
    """
    # A match's exposure is the unredacted length before its end minus that before its start. One
    # sweep-line pass over these offsets and the redacted spans computes both without a self-join.
    boundaries = _build_span_lineage(redaction_plan).selectExpr(
        *SPAN_COLUMNS,
        "nvl2(placeholder, end_char - start_char, 0) AS removed",
        "survived AND pattern > 0 AS won",
        "explode(if(survived, map(start_char, 0), map(start_char, -1, end_char, 1)))"
        " AS (edge, sign)",
    )
    running_window = "OVER (PARTITION BY source, row_id, field ORDER BY edge)"
    removed_past_edge = f"max(edge + removed) {running_window} - edge"
    cumulative = derive(
        boundaries,
        readable=f"edge - sum(removed) {running_window} + {removed_past_edge}",
    )
    return aggregate(
        cumulative,
        by=SPAN_COLUMNS,
        exposed_chars="int(sum(sign * readable))",
        reason="if(bool_or(won), 'shielded', 'overlapped')",
    ).filter("exposed_chars > 0")


def compute_pattern_coverage(
    pairs: DataFrame, patterns: Mapping[str, str] = IDENTIFIER_PATTERNS
) -> DataFrame:
    """Report whether each pattern is `valid`, and its number of `matches`, texts hit and rows hit.

    Invalid or unsafe patterns are logged, excluded from the scan and reported with null counts.
    """
    return vet_patterns(pairs, patterns).drop("safe", "problem")


def vet_patterns(pairs: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Like `compute_pattern_coverage`, plus whether each valid pattern is `safe` and any `problem`.

    Patterns are validated before any text is read.
    """
    spark = pairs.sparkSession
    invalid = {
        label: error
        for label, regex in patterns.items()
        if (error := find_pattern_error(spark, regex))
    }
    valid = {
        label: pattern for label, pattern in patterns.items() if label not in invalid
    }
    unsafe = {
        label: error
        for label, regex in valid.items()
        if (error := find_backtracking_risk(spark, regex))
    }
    for label, problem in (invalid | unsafe).items():
        log.warning("Identifier pattern %s is left out: %s", label, problem)
    safe = {label: pattern for label, pattern in valid.items() if label not in unsafe}
    hits_per_text = (
        f"transform(array(question, answer), text -> {count_identifiers('text', safe)})"
    )
    hits = with_columns_no_pushdown(pairs, hits=f"flatten({hits_per_text})").selectExpr(
        "hits", "posexplode(hits)"
    )
    hit_counts = hits.selectExpr(
        "col.label",
        "true AS valid",
        "col.matches",
        "1 AS texts",
        "int(array_position(hits.label, col.label) = pos + 1) AS rows",
    )
    default_rows = [
        (
            (label, True, 0, 0, 0)
            if label in safe
            else (label, label in valid, None, None, None)
        )
        for label in patterns
    ]
    coverage = aggregate(
        hit_counts.union(create_local_df(spark, default_rows, hit_counts.schema)),
        by=["label", "valid"],
        matches="sum(matches)",
        texts_hit="sum(texts)",
        rows_hit="sum(rows)",
    )
    problem = f"string({lookup(invalid | unsafe, 'label')})"
    return derive(
        coverage, safe="if(valid, matches IS NOT NULL, NULL)", problem=problem
    )


def _build_span_lineage(redaction_plan: DataFrame) -> DataFrame:
    """Return one row per pattern match, plus one per span that `survived` overlap resolution."""
    stages = "explode(map(false, matches, true, spans)) AS (survived, found)"
    return explode_spans(
        redaction_plan.selectExpr(*PAIR_KEY, stages),
        "found",
        key=[*PAIR_KEY, "survived"],
    )
