"""De-identification: detect spans, resolve overlaps, decide which to redact and replace them.

Spans are passed between steps in map columns keyed by text field name:

- `entities` (optional) holds the spans detected by a tagger or a gazetteer;
- `matches` holds every match of the identifier patterns;
- `spans` holds the non-overlapping spans selected from both, and later their placeholders.

All steps run in the JVM, and none shuffles unless the protected names come from a table. Errors
are deliberately not caught: a text that cannot be redacted fails the job instead of reaching the
output unredacted.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from carecorpus.constants import PAIR_KEY, TEXT_FIELDS
from carecorpus.frames import aggregate, with_columns_no_pushdown, derive
from carecorpus.functions.entity_rules import EntityRules
from carecorpus.functions.identifiers import find_identifiers
from carecorpus.functions.regex import find_backtracking_risk, find_pattern_error
from carecorpus.functions.spans import (
    CONTEXT_RADIUS,
    EMPTY_SPANS,
    update_span,
    merge_overlaps,
    label_regions_by_first_match,
    filter_redacted_spans,
    replace_spans,
    resolve_overlaps,
    slice_text_blocks,
    split_text_blocks,
    window_text,
)
from carecorpus.functions.sql import Sql, bind, identifier, literal, lookup
from carecorpus.lexicons import IDENTIFIER_PATTERNS, STRICT_IDENTIFIER_PATTERNS
from carecorpus.protected_names import (
    LISTED_FLAG_COLUMN,
    ProtectedNameSource,
    InlineProtectedNames,
)

log = logging.getLogger(__name__)

ENTITY_PLACEHOLDER = "[ANONYMIZED]"

_SPAN_TEXT = slice_text_blocks("blocks", "span.start_char", "span.end_char")


@dataclass(frozen=True)
class RedactionRules:
    """Configuration for which identifiers to redact and which names to preserve.

    By default, a pattern match can be dropped during overlap resolution, or preserved because it
    looks like a medical term. With `cover_every_match`, every match is redacted in full:
    overlapping matches and redacted entities are merged into one region, which takes the label
    of its first match.
    """

    patterns: Mapping[str, str] = field(default_factory=IDENTIFIER_PATTERNS.copy)
    protected: ProtectedNameSource = InlineProtectedNames()
    cover_every_match: bool = False
    radius: int = CONTEXT_RADIUS


DEFAULT_RULES = RedactionRules()
STRICT_RULES = RedactionRules(STRICT_IDENTIFIER_PATTERNS, cover_every_match=True)


def filter_valid_patterns(
    spark: SparkSession, patterns: Mapping[str, str]
) -> dict[str, str]:
    """Return the valid patterns in their original order, logging a warning for each invalid one.

    Raises `ValueError` if a valid pattern could stall a task through catastrophic backtracking,
    because skipping it would leave its matches unredacted.
    """
    valid_patterns = {}
    for label, pattern in patterns.items():
        if error := find_pattern_error(spark, pattern):
            log.warning("Identifier pattern %s is left out: %s", label, error)
        elif backtracking_risk := find_backtracking_risk(spark, pattern):
            raise ValueError(
                f"Identifier pattern {label} is unsafe: {backtracking_risk}"
            )
        else:
            valid_patterns[label] = pattern
    return valid_patterns


def build_field_map(
    value_fn: Callable[[str], Sql] = identifier, fields: Sequence[str] = TEXT_FIELDS
) -> Sql:
    """Build a SQL map from each field name to `value_fn(name)`, by default the field's text."""
    return f"map({', '.join(f'{literal(name)}, {value_fn(name)}' for name in fields)})"


def explode_texts(pairs: DataFrame) -> DataFrame:
    """Return one `(source, row_id, field, text)` row per non-null question and answer."""
    texts_df = pairs.selectExpr(
        *PAIR_KEY, f"explode({build_field_map()}) AS (field, text)"
    )
    return texts_df.filter("text IS NOT NULL")


def explode_spans(
    df: DataFrame, span_map: Sql, key: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Explode a field-to-spans map into one row per span, with the key columns and `field`."""
    per_field_df = df.selectExpr(*key, f"explode({span_map}) AS (field, _spans)")
    return per_field_df.selectExpr(*key, "field", "inline(_spans)")


def extract_span_texts(pairs: DataFrame, column: str) -> DataFrame:
    """Return one row per span in `matches` or `entities`, with offsets, label and `span_text`."""
    span_struct = (
        f"struct(span.start_char, span.end_char, span.label, {_SPAN_TEXT} AS span_text)"
    )
    return explode_spans(pairs, _transform_spans(column, TEXT_FIELDS, span_struct))


def attach_entities(pairs: DataFrame, entity_spans: DataFrame) -> DataFrame:
    """Add `entities` from `(source, row_id, field, span)` rows. Assumes few spans per text."""
    span_map = build_field_map(
        lambda name: f"collect_list(span) FILTER (WHERE field = {literal(name)})"
    )
    return pairs.join(
        aggregate(entity_spans, PAIR_KEY, entities=span_map), list(PAIR_KEY), "left"
    )


def detect_pattern_spans(
    df: DataFrame,
    patterns: Mapping[str, str] = IDENTIFIER_PATTERNS,
    fields: Sequence[str] = TEXT_FIELDS,
) -> DataFrame:
    """Add `matches`, the identifier pattern matches in each text field."""
    text_map = build_field_map(fields=fields)
    matches = find_identifiers("text", patterns)
    return with_columns_no_pushdown(
        df, matches=f"transform_values({text_map}, (field, text) -> {matches})"
    )


def resolve_spans(df: DataFrame) -> DataFrame:
    """Add `spans`, the spans from `matches` and `entities` that remain after overlap resolution."""
    span_cols = [name for name in ("matches", "entities") if name in df.columns]
    candidates = ", ".join(
        f"coalesce({column}[field], {EMPTY_SPANS})" for column in span_cols
    )
    resolved = resolve_overlaps(f"concat({candidates})")
    return with_columns_no_pushdown(
        df, spans=f"transform_values({span_cols[0]}, (field, found) -> {resolved})"
    )


def decide_redactions(
    df: DataFrame,
    rules: RedactionRules = DEFAULT_RULES,
    fields: Sequence[str] = TEXT_FIELDS,
) -> DataFrame:
    """Assign a placeholder to each span in `spans` that needs redaction."""
    context_window = window_text(
        "blocks", "span.start_char", "span.end_char", rules.radius
    )

    def needs_redaction(span_text: Sql) -> Sql:
        entity_rules = EntityRules(
            span_text, context_window, "span.context", rules.protected
        )
        return entity_rules.needs_redaction("span.label", rules.patterns)

    updated_span = (
        f"if({bind(_SPAN_TEXT, needs_redaction)}, {_with_placeholder(rules)}, span)"
    )
    span_texts = f"flatten(map_values({_transform_spans('spans', fields, _SPAN_TEXT)}))"
    prepared_df = rules.protected.look_up(df, span_texts, PAIR_KEY)
    return with_columns_no_pushdown(
        prepared_df, spans=_transform_spans("spans", fields, updated_span)
    ).drop(LISTED_FLAG_COLUMN)


def plan_redactions(
    df: DataFrame,
    rules: RedactionRules = DEFAULT_RULES,
    fields: Sequence[str] = TEXT_FIELDS,
) -> DataFrame:
    """Add `matches` and `spans` with placeholders assigned, using `entities` if present."""
    if not rules.cover_every_match:
        resolved_df = resolve_spans(detect_pattern_spans(df, rules.patterns, fields))
        return decide_redactions(resolved_df, rules, fields)

    matches = f"transform(found, span -> {_with_placeholder(rules)})"
    regions = merge_overlaps(matches)
    if "entities" in df.columns:
        df = decide_redactions(resolve_spans(df), rules, fields)
        entities = f"coalesce({filter_redacted_spans('spans[field]')}, {EMPTY_SPANS})"
        regions = label_regions_by_first_match(
            merge_overlaps(f"concat({matches}, {entities})"), matches
        )
    return with_columns_no_pushdown(
        detect_pattern_spans(df, rules.patterns, fields),
        spans=f"transform_values(matches, (field, found) -> {regions})",
    )


def apply_redactions(df: DataFrame, fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Replace spans with placeholders, count `redactions` and keep only the redacted `spans`."""
    filtered_df = derive(
        df,
        spans=f"transform_values(spans, (field, kept) -> {filter_redacted_spans('kept')})",
    )
    field_spans = {name: f"spans[{literal(name)}]" for name in fields}
    redacted_texts = {
        name: replace_spans(identifier(name), field_spans[name]) for name in fields
    }
    redaction_count = " + ".join(f"size({field_spans[name]})" for name in fields)
    return with_columns_no_pushdown(
        filtered_df, **redacted_texts, redactions=redaction_count
    ).drop("matches", "entities")


def deidentify(
    df: DataFrame,
    rules: RedactionRules = DEFAULT_RULES,
    fields: Sequence[str] = TEXT_FIELDS,
) -> DataFrame:
    """Redact each text column independently and add a `redactions` count; nulls are preserved."""
    return apply_redactions(plan_redactions(df, rules, fields), fields).drop("spans")


def _transform_spans(column: str, fields: Sequence[str], span_expr: Sql) -> Sql:
    """Apply `span_expr` to each `span` in a map column; it may slice the text via `blocks`."""
    blocks = split_text_blocks(f"{build_field_map(fields=fields)}[field]")
    transformed = f"transform(array({blocks}), blocks -> transform(found, span -> {span_expr}))[0]"
    return f"transform_values({column}, (field, found) -> if(size(found) > 0, {transformed}, array()))"


def _with_placeholder(rules: RedactionRules) -> Sql:
    pattern_placeholder = lookup(
        {label: f"[{label}]" for label in rules.patterns}, "span.label"
    )
    return update_span(
        "span",
        placeholder=f"coalesce({pattern_placeholder}, {literal(ENTITY_PLACEHOLDER)})",
    )
