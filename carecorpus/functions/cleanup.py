"""Post-processing of raw language model output."""

import re
from collections.abc import Sequence
from functools import reduce

from carecorpus.functions.regex import to_unicode_regex
from carecorpus.functions.sql import Sql, bind, literal
from carecorpus.functions.text import (
    collapse_space,
    contains_all,
    fold_case,
    strip,
    replace_matches,
)
from carecorpus.lexicons import PROMOTION_PATTERNS

SENTENCE_SEPARATOR = ". "

# Formatting rules as (pattern, replacement, prefilter substrings), applied in order: numbered
# items, dashed items, a capital after a colon, and extra blank lines. A number is matched only
# from its first digit, which keeps matching linear on a long run of digits.
_LIST_FORMAT_RULES = (
    (r"\d(?<!\d\d)\d*\.\s", "\n\n$0", ()),
    (r"\s-\s", "\n\n- ", ("-",)),
    (r":\s*([A-Z])", ":\n\n$1", (":",)),
    (r"\n{3,}", "\n\n", ("\n\n\n",)),
)

_COMPLETE_SENTENCES_PATTERN = r"(?s)\A.+[.!?]"
_LAZY_WILDCARD = ".*?"
_PHRASE_CHAIN_PATTERN = re.compile(r"(?:[A-Za-z ]+\.\*\?)+\\\.")
_LITERAL_PREFIX_PATTERN = re.compile(r"(?:[A-Za-z ](?![?*{]))*")


def strip_promotions(text: Sql, patterns: Sequence[str] = PROMOTION_PATTERNS) -> Sql:
    """Remove each pattern's matches in order, ignoring case, then collapse whitespace."""

    def apply_patterns(value: Sql) -> Sql:
        return f"if({_may_match(value, patterns)}, {reduce(_remove_matches, patterns, value)}, {value})"

    return collapse_space(bind(text, apply_patterns))


def has_promotion(text: Sql, patterns: Sequence[str] = PROMOTION_PATTERNS) -> Sql:
    """Check whether the text contains a promotion that `strip_promotions` would remove."""
    return bind(
        text,
        lambda x: f"{_may_match(x, patterns)} AND {reduce(_remove_matches, patterns, x)} != {x}",
    )


def split_sentences(text: Sql) -> Sql:
    """Split on ". " into trimmed, non-empty sentences; the last one keeps its full stop."""
    sentences = f"split({text}, {literal(re.escape(SENTENCE_SEPARATOR))})"
    return f"array_remove(transform({sentences}, piece -> {strip('piece')}), '')"


def dedup_sentences(text: Sql) -> Sql:
    """Remove exact duplicate sentences, keeping the first occurrence."""
    return f"array_join(array_distinct({split_sentences(text)}), {literal(SENTENCE_SEPARATOR)})"


def repair_ending(text: Sql) -> Sql:
    """Truncate unfinished text to its last complete sentence, or append a full stop if none."""
    return bind(
        text,
        lambda x: f"""CASE {classify_ending_repair(x)}
            WHEN 'none' THEN {x}
            WHEN 'cut' THEN regexp_extract({x}, {literal(_COMPLETE_SENTENCES_PATTERN)}, 0)
            ELSE concat({x}, '.')
        END""",
    )


def classify_ending_repair(text: Sql) -> Sql:
    """Return the repair that `repair_ending` would apply: `none`, `cut` or `appended`."""
    return bind(
        text,
        lambda x: f"""CASE
            WHEN {x} = '' OR endswith({x}, '.') OR endswith({x}, '!') OR endswith({x}, '?')
                THEN 'none'
            WHEN regexp_like({x}, {literal(_COMPLETE_SENTENCES_PATTERN)}) THEN 'cut'
            ELSE 'appended'
        END""",
    )


def format_lists(text: Sql) -> Sql:
    """Put inline numbered and dashed list items on separate lines."""
    for pattern, replacement, prefilters in _LIST_FORMAT_RULES:
        text = replace_matches(text, to_unicode_regex(pattern), replacement, prefilters)
    return strip(text)


def clean_reply(reply: Sql, promotions: Sequence[str] = PROMOTION_PATTERNS) -> Sql:
    """Strip promotions, deduplicate sentences, repair the ending and format lists."""
    return format_lists(
        repair_ending(dedup_sentences(strip_promotions(reply, promotions)))
    )


def _may_match(text: Sql, patterns: Sequence[str]) -> Sql:
    def has_required_phrases(folded: Sql) -> Sql:
        return (
            " OR ".join(
                contains_all(folded, _extract_required_phrases(p)) for p in patterns
            )
            or "false"
        )

    return bind(fold_case(text), has_required_phrases)


def _extract_required_phrases(pattern: str) -> list[str]:
    """Return the lowercase phrases that any matching text must contain; may be empty."""
    if _PHRASE_CHAIN_PATTERN.fullmatch(pattern):
        return pattern.lower().split(_LAZY_WILDCARD)[:-1]
    return [] if "|" in pattern else [_LITERAL_PREFIX_PATTERN.match(pattern)[0].lower()]


def _remove_matches(text: Sql, pattern: str) -> Sql:
    """Remove the pattern's matches from the text.

    Phrases joined by lazy wildcards backtrack in cubic time on text that repeats the first phrases
    but lacks the last. If the nearest occurrences fail to match, so do all later ones. Such a chain
    is therefore rewritten with atomic groups, plus a fallback that consumes the rest of the text
    in one step and leaves it unchanged.
    """
    if not _PHRASE_CHAIN_PATTERN.fullmatch(pattern):
        return replace_matches(text, to_unicode_regex(pattern, "is"), "")
    prefix, *remaining_phrases = pattern.split(_LAZY_WILDCARD)
    atomic_groups = "".join(
        f"(?>{_LAZY_WILDCARD}{phrase})" for phrase in remaining_phrases
    )
    return replace_matches(
        text, to_unicode_regex(f"{prefix}{atomic_groups}|({prefix}.*)", "is"), "$1"
    )
