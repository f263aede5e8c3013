"""SQL expressions for the labelled spans of a text.

Offsets are 0-based, end-exclusive code points. Spans are stored in an array on the same row as
their text, so resolving and replacing them needs no shuffle.
"""

from collections.abc import Callable

from carecorpus.functions.sql import Sql, bind, is_in, scan_array
from carecorpus.functions.text import extract_matches
from carecorpus.lexicons import CLINICAL_LABELS

# Field order defines precedence, so a plain sort ranks spans: leftmost, then longest, then
# entities (`pattern` 0) before the numbered patterns, then by mention ID and label.
SPAN_TYPE = (
    "struct<start_char:int, negated_end:int, pattern:int, mention_id:bigint, label:string,"
    " end_char:int, context:string, placeholder:string>"
)
EMPTY_SPANS = f"CAST(array() AS array<{SPAN_TYPE}>)"

CONTEXT_RADIUS = 200

_BLOCK_CHARS = 2048


def make_span(
    start_char: Sql,
    end_char: Sql,
    label: Sql,
    *,
    pattern: Sql = "0",
    mention_id: Sql = "NULL",
    context: Sql = "'neutral'",
    placeholder: Sql = "NULL",
) -> Sql:
    """Build a span struct. Only spans with a `placeholder` are redacted."""
    sort_fields = f"{start_char}, -({end_char}), {pattern}, {mention_id}, {label}"
    return f"CAST(struct({sort_fields}, {end_char}, {context}, {placeholder}) AS {SPAN_TYPE})"


def update_span(span: Sql, **overrides: Sql) -> Sql:
    """Return a copy of the span with the given fields replaced."""
    field_names = (
        "start_char",
        "end_char",
        "label",
        "pattern",
        "mention_id",
        "context",
        "placeholder",
    )
    return make_span(**{name: f"{span}.{name}" for name in field_names} | overrides)


def split_text_blocks(text: Sql) -> Sql:
    """Split the text into fixed-size blocks so that repeated substring extraction is cheap.

    `substr` scans a UTF-8 string from the start, so it would rescan a long text for every span.
    """
    blocks = extract_matches(text, f"(?s).{{1,{_BLOCK_CHARS}}}+")
    return f"if(octet_length({text}) <= {_BLOCK_CHARS}, array({text}), {blocks})"


def slice_text_blocks(blocks: Sql, start: Sql, end: Sql) -> Sql:
    """Return the substring between two offsets, given the output of `split_text_blocks`."""
    first_block, last_block = (
        f"int(({offset}) div {_BLOCK_CHARS})" for offset in (start, end)
    )
    joined = f"concat_ws('', slice({blocks}, {first_block} + 1, {last_block} - {first_block} + 1))"
    return f"substr({joined}, ({start}) % {_BLOCK_CHARS} + 1, {end} - ({start}))"


def window_start(start: Sql, radius: int = CONTEXT_RADIUS) -> Sql:
    """Return the start offset of a span's context window."""
    return f"greatest({start} - {radius}, 0)"


def window_text(blocks: Sql, start: Sql, end: Sql, radius: int = CONTEXT_RADIUS) -> Sql:
    """Return the span's text with up to `radius` characters of context on either side."""
    return slice_text_blocks(blocks, window_start(start, radius), f"{end} + {radius}")


def resolve_overlaps(spans: Sql) -> Sql:
    """Select non-overlapping spans and return them in text order.

    Spans are processed in precedence order, and a span is kept if it does not overlap the last kept
    span. On overlap, a disease or chemical span replaces the last kept span; any other span is
    dropped and does not affect later spans.
    """

    def is_selected(prev_end: Sql, span: Sql) -> Sql:
        return f"{span}.start_char >= {prev_end} OR {is_in(f'{span}.label', CLINICAL_LABELS)}"

    def update_end(prev_end: Sql, span: Sql) -> Sql:
        return f"if({is_selected(prev_end, span)}, {span}.end_char, {prev_end})"

    def drop_superseded(selected: Sql) -> Sql:
        next_is_disjoint = f"coalesce(get({selected}, number + 1).clear, true)"
        return f"filter({selected}, (step, number) -> {next_is_disjoint}).span"

    def select_spans(steps: Sql) -> Sql:
        return bind(
            f"filter({steps}, step -> {is_selected('step.reach', 'step.span')})",
            drop_superseded,
        )

    return _sweep_spans(spans, update_end, select_spans)


def merge_overlaps(spans: Sql) -> Sql:
    """Merge overlapping spans into disjoint regions, in text order.

    Each region is its first span with the end offset extended to cover the merged spans.
    """

    def build_regions(steps: Sql) -> Sql:
        def extend_spans(first_steps: Sql) -> Sql:
            end = f"coalesce(get({first_steps}, number + 1).reach, array_max({steps}.span.end_char))"
            region = update_span("step.span", end_char=end)
            return f"transform({first_steps}, (step, number) -> {region})"

        return bind(f"filter({steps}, step -> step.clear)", extend_spans)

    return _sweep_spans(
        spans,
        lambda prev_end, span: f"greatest({prev_end}, {span}.end_char)",
        build_regions,
    )


def label_regions_by_first_match(regions: Sql, matches: Sql) -> Sql:
    """Assign each disjoint region the label and placeholder of the first match inside it."""

    def assign_labels(sorted_spans: Sql) -> Sql:
        # With `pattern` set to 0, a region sorts immediately before the matches that it covers.
        next_span = f"get({sorted_spans}, number + 1)"
        relabelled = update_span(
            next_span, start_char="span.start_char", end_char="span.end_char"
        )
        region = f"if(span.pattern > 0, NULL, if({next_span}.pattern > 0, {relabelled}, span))"
        return f"filter(transform({sorted_spans}, (span, number) -> {region}), span -> span IS NOT NULL)"

    reset_regions = f"transform({regions}, span -> {update_span('span', pattern='0')})"
    return bind(f"sort_array(concat({reset_regions}, {matches}))", assign_labels)


def filter_redacted_spans(spans: Sql) -> Sql:
    """Return the spans that have a placeholder."""
    return f"filter({spans}, span -> span.placeholder IS NOT NULL)"


def replace_spans(text: Sql, spans: Sql) -> Sql:
    """Replace each span in the text with its placeholder. Spans must be disjoint and sorted."""

    def build_segments(blocks: Sql) -> Sql:
        prev_end = f"coalesce(get({spans}, number - 1).end_char, 0)"
        gap = slice_text_blocks(blocks, prev_end, "span.start_char")
        return f"transform({spans}, (span, number) -> concat({gap}, span.placeholder))"

    segments = bind(split_text_blocks(text), build_segments)
    suffix = f"substr({text}, element_at({spans}, -1).end_char + 1)"
    return f"if(size({spans}) = 0, {text}, concat_ws('', {segments}, {suffix}))"


def _sweep_spans(
    spans: Sql, update_end: Callable[[Sql, Sql], Sql], finalize: Callable[[Sql], Sql]
) -> Sql:
    """Scan the spans in precedence order and apply `finalize` to the resulting steps.

    Each step holds a `span`, the running end offset of the preceding spans (`reach`), and whether
    the span starts at or after that offset (`clear`). Fewer than two spans are returned unchanged.
    """

    def sweep(sorted_spans: Sql) -> Sql:
        steps = f"""zip_with(
            {sorted_spans},
            slice({scan_array(sorted_spans, update_end)}, 1, size({sorted_spans})),
            (span, reach) -> struct(span AS span, reach AS reach, span.start_char >= reach AS clear)
        )"""
        return f"if(size({sorted_spans}) < 2, {sorted_spans}, {bind(steps, finalize)})"

    return bind(f"sort_array({spans})", sweep)
