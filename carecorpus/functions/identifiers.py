"""Regex-based detection of identifiers, such as email addresses and phone numbers, in the JVM."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from typing import NamedTuple

from carecorpus.functions.regex import to_unicode_regex
from carecorpus.functions.spans import make_span
from carecorpus.functions.sql import Sql, bind, literal, scan_array
from carecorpus.functions.text import extract_matches, has_match
from carecorpus.lexicons import IDENTIFIER_PATTERNS, STRICT_IDENTIFIER_PATTERNS


class _RegexPrefilter(NamedTuple):
    """Cheap necessary conditions that speed up a pattern without changing its matches."""

    cue: str
    """A regex found in every text with a match. Texts without it skip the pattern."""
    lead: str
    """A lookahead that holds where a match starts. Other positions skip the boundary test."""
    approach: str = ""
    """A regex for what leads up to a match, if only a few of the possible starts need trying."""


_EMAIL_PREFILTER = "@"
# Matches a digit that starts a long number or follows a number label, such as "id" or "#".
_NUMBER_PREFILTER = (
    r"\d(?:[\d./\s-]{6}"
    r"|(?<![\d.-]\d)(?<=(?:patient|case|record|id|num|number|mrn|chart|#|:)\s?\d|\s\s\d))"
)
# An email address starts where the previous match ended, or at the first word in a run of address
# characters. If it fails there it also fails later in the run, and retrying takes quadratic time.
_TOKEN_START_ANCHOR = r"(?:\G|(?<![\w.-])[.-]*+)"

_PREFILTERS_BY_LABEL = {
    "EMAIL": _RegexPrefilter(
        _EMAIL_PREFILTER, "(?![^ @]{0,40}+ )", _TOKEN_START_ANCHOR
    ),
    "PHONE": _RegexPrefilter(_NUMBER_PREFILTER, r"(?=[\d(]\d\d[\d).\s-]{7})"),
    "SSN": _RegexPrefilter(_NUMBER_PREFILTER, r"(?=\d\d\d[.-]?\d\d[.-]?\d\d)"),
    "PATIENT_ID": _RegexPrefilter(_NUMBER_PREFILTER, "(?=[pcri][aed])"),
    "USERNAME": _RegexPrefilter(_EMAIL_PREFILTER, "(?=@)"),
    "IP_ADDRESS": _RegexPrefilter(_NUMBER_PREFILTER, r"(?=\d\d?\d?\.\d)"),
    "CREDIT_CARD": _RegexPrefilter(_NUMBER_PREFILTER, r"(?=\d\d\d\d[.\s-]?\d)"),
    "DATE": _RegexPrefilter(_NUMBER_PREFILTER, r"(?=\d\d?[/-]\d\d?[/-])"),
    "MEDICAL_RECORD": _RegexPrefilter(_NUMBER_PREFILTER, "(?=[mc][reh])"),
}

# Keyed by pattern rather than label, so a custom pattern never inherits the wrong prefilter.
_PREFILTERS_BY_PATTERN = {
    patterns[label]: prefilter
    for patterns in (IDENTIFIER_PATTERNS, STRICT_IDENTIFIER_PATTERNS)
    for label, prefilter in _PREFILTERS_BY_LABEL.items()
}

# Never-matching placeholder that preserves the result type when no patterns are given.
_NEVER_MATCH_PATTERNS = {"": "(?!)"}


def find_identifiers(text: Sql, patterns: Mapping[str, str]) -> Sql:
    """Return the spans of all matches. Each pattern is applied independently, ignoring case.

    Spark returns matches but not their offsets, so each match is extracted a second time together
    with the gap before it. The cumulative lengths of these segments give the end offsets.
    """

    def build_match_struct(
        pattern_index: int, label: str, regex: str, matches: Sql
    ) -> Sql:
        segments = extract_matches(text, rf"\G(?s:.*?)(?:{regex})")
        pattern_fields = f"{pattern_index} AS pattern, {literal(label)} AS label"
        return f"array(struct({pattern_fields}, {matches} AS matches, {segments} AS strides))"

    end_offsets = scan_array(
        "hit.strides", lambda acc, segment: f"{acc} + length({segment})"
    )
    span = make_span("stop - length(found)", "stop", "hit.label", pattern="hit.pattern")
    return f"""flatten(transform(
        {_scan_patterns(text, patterns, build_match_struct)},
        hit -> zip_with(hit.matches, slice({end_offsets}, 2, size(hit.matches)), (found, stop) -> {span})
    ))"""


def count_identifiers(text: Sql, patterns: Mapping[str, str]) -> Sql:
    """Return an array with a struct of `label` and `matches` count for each matching pattern."""

    def build_count_struct(
        _pattern_index: int, label: str, _regex: str, matches: Sql
    ) -> Sql:
        return f"array(struct({literal(label)} AS label, size({matches}) AS matches))"

    return _scan_patterns(text, patterns, build_count_struct)


def _scan_patterns(
    text: Sql, patterns: Mapping[str, str], build_result: Callable[..., Sql]
) -> Sql:
    """Concatenate the `build_result(index, label, regex, matches)` arrays of matching patterns."""

    def build_scan(pattern_index: int, label: str, regex: str, group: int) -> Sql:
        return bind(
            extract_matches(text, regex, group),
            lambda x: f"if(size({x}) > 0, {build_result(pattern_index, label, regex, x)}, array())",
        )

    scans_by_prefilter = defaultdict(list)
    for pattern_index, (label, pattern) in enumerate(
        (patterns or _NEVER_MATCH_PATTERNS).items(), start=1
    ):
        prefilter, regex, group = _optimize_pattern(pattern)
        scans_by_prefilter[prefilter].append(
            build_scan(pattern_index, label, to_unicode_regex(regex, "i"), group)
        )
    guarded_scans = [
        f"if({_matches_prefilter(text, prefilter)}, concat({', '.join(scans)}), array())"
        for prefilter, scans in scans_by_prefilter.items()
    ]
    return f"concat({', '.join(guarded_scans)})"


def _optimize_pattern(pattern: str) -> tuple[str, str, int]:
    """Return the prefilter (empty if unknown), a faster equivalent regex and its capture group."""
    if pattern not in _PREFILTERS_BY_PATTERN:
        return "", pattern, 0
    prefilter, lookahead, anchor = _PREFILTERS_BY_PATTERN[pattern]
    # These patterns never need to backtrack into whitespace, which takes cubic time on a long run.
    regex = pattern.replace(r"\s*", r"\s*+")
    return (
        (prefilter, f"{lookahead}{anchor}({regex})", 1)
        if anchor
        else (prefilter, lookahead + regex, 0)
    )


def _matches_prefilter(text: Sql, prefilter: str) -> Sql:
    if prefilter == _EMAIL_PREFILTER:
        return f"contains({text}, {literal(prefilter)})"
    return has_match(text, to_unicode_regex(prefilter, "i"))
