"""String expressions that follow Unicode for white space, case and words."""

import re
from collections.abc import Sequence
from string import ascii_lowercase

from carecorpus.functions.regex import WORD_CHAR
from carecorpus.functions.sql import Sql, bind, literal

# The characters with the Unicode White_Space property.
WHITESPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_NON_SPACE_PATTERN = r"(?U)\S"
# Any run of white space but a lone plain space; not matching that saves one replacement per word.
_IRREGULAR_SPACE_PATTERN = r"(?U)\s(?:\s+|(?<! ))"
# Neither a word character, a space nor basic punctuation. The common characters are spelled out
# because Java tests such a class by table, three times faster than by Unicode category.
_SYMBOL_PATTERN = f"[^{ascii_lowercase} .,;:!?-](?<!{WORD_CHAR})"

# Small letters that share their capital with another small letter.
_CASE_VARIANTS = {"ı": "i", "ſ": "s", "µ": "μ", "ς": "σ"}


def replace_matches(
    text: Sql, pattern: str, replacement: str, cues: Sequence[str] = ()
) -> Sql:
    """The text with every match of a regular expression replaced.

    If every match contains one of `cues`, naming them lets other texts skip the slower regex.
    """

    def replaced(it: Sql) -> Sql:
        return f"regexp_replace({it}, {literal(pattern)}, {literal(replacement)})"

    if cues:
        return bind(
            text, lambda it: f"if({contains_any(it, cues)}, {replaced(it)}, {it})"
        )
    return replaced(text)


def has_match(text: Sql, pattern: str) -> Sql:
    """Whether a regular expression matches somewhere in the text."""
    return f"regexp_like({text}, {literal(pattern)})"


def extract_matches(text: Sql, pattern: str, group: int = 0) -> Sql:
    """The matches of a regular expression, left to right."""
    return f"regexp_extract_all({text}, {literal(pattern)}, {group})"


def strip(text: Sql) -> Sql:
    """The text without leading and trailing white space; `trim` removes only plain spaces."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def is_blank(text: Sql) -> Sql:
    """Whether the text is empty or all white space."""
    return f"(NOT {has_match(text, _NON_SPACE_PATTERN)})"


def collapse_space(text: Sql) -> Sql:
    """The stripped text with each run of white space replaced by one space."""
    return f"trim({replace_matches(text, _IRREGULAR_SPACE_PATTERN, ' ')})"


def fold_case(text: Sql) -> Sql:
    """A caseless form with exactly one code point for each of the text's, so offsets carry over."""

    def fold(it: Sql) -> Sql:
        # "İ" is the only letter whose lower case is longer than itself.
        folded = f"lower(replace({it}, 'İ', 'i'))"
        for variant, letter in _CASE_VARIANTS.items():
            folded = f"replace({folded}, {literal(variant)}, {literal(letter)})"
        # Replacing is several times slower than looking, and few texts need it.
        return f"if({contains_any(it, ['İ', 'Σ', *_CASE_VARIANTS])}, {folded}, lower({it}))"

    return bind(text, fold)


def lower_or_empty(text: Sql) -> Sql:
    """The lower-cased text; null counts as empty."""
    return f"lower(coalesce({text}, ''))"


def count_contained(text: Sql, phrases: Sequence[str]) -> Sql:
    """How many of `phrases` are substrings of the text."""
    return bind(
        text,
        lambda it: " + ".join(f"int({t})" for t in _contains_predicates(it, phrases))
        or "0",
    )


def contains_any(text: Sql, phrases: Sequence[str]) -> Sql:
    """Whether one of `phrases` is a substring of the text."""
    return bind(
        text, lambda it: " OR ".join(_contains_predicates(it, phrases)) or "false"
    )


def contains_all(text: Sql, phrases: Sequence[str]) -> Sql:
    """Whether each of `phrases` is a substring of the text."""
    return bind(
        text, lambda it: " AND ".join(_contains_predicates(it, phrases)) or "true"
    )


def contains_whole_phrase(text: Sql, phrases: Sequence[str]) -> Sql:
    """Whether one of `phrases` occurs with no word character directly before or after it."""
    whole = f"(?<!{WORD_CHAR})(?:{'|'.join(map(re.escape, phrases))})(?!{WORD_CHAR})"
    # The substring test is far cheaper than the regex and rules out most texts.
    return bind(
        text, lambda it: f"{contains_any(it, phrases)} AND {has_match(it, whole)}"
    )


def digest(text: Sql) -> Sql:
    """The 32-byte SHA-256 digest, which stands in for a long text in shuffles and keys."""
    return f"unhex(sha2({text}, 256))"


def normalize(text: Sql) -> Sql:
    """The form in which answers are compared: lower case, words and basic punctuation only."""
    plain = replace_matches(collapse_space(f"lower({text})"), _SYMBOL_PATTERN, "")
    return replace_matches(plain, r"([.!?])\1+", "$1", cues=("..", "!!", "??"))


def _contains_predicates(text: Sql, phrases: Sequence[str]) -> list[Sql]:
    return [f"contains({text}, {literal(phrase)})" for phrase in phrases]
