"""Unicode-aware regular expressions for Spark's JVM regex functions."""

import re
from functools import lru_cache, partial

from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

from carecorpus.functions.backtracking import ALPHABET, ambiguous_repeat

# U+10000 is already a letter, but listing it makes Java evaluate lookbehinds by code point instead
# of by UTF-16 unit, so that letters outside the BMP also count as word characters in lookbehinds.
_WORD_CHARACTERS = "\\p{L}\\p{N}_\U00010000"
WORD_CHAR = f"[{_WORD_CHARACTERS}]"
NON_WORD_CHAR = f"[^{_WORD_CHARACTERS}]"

_WORD_ESCAPES = {
    r"\w": WORD_CHAR,
    r"\W": NON_WORD_CHAR,
    r"\b": f"(?:(?<!{WORD_CHAR})(?={WORD_CHAR})|(?!{WORD_CHAR})(?<={WORD_CHAR}))",
    r"\B": f"(?:(?<={WORD_CHAR})(?={WORD_CHAR})|(?!{WORD_CHAR})(?<!{WORD_CHAR}))",
}

_PROBE_TEXTS = ("", "Aa 1_, -\n")


def to_unicode_regex(pattern: str, flags: str = "") -> str:
    r"""Rewrite a pattern to use Unicode `\d` and `\s`, with `\w` as letters, numbers and underscore.

    Java's Unicode `\w` and `\b` include combining marks and exclude numbers such as "²".
    """
    translated = re.sub(
        r"\\.", lambda escape: _WORD_ESCAPES.get(escape[0], escape[0]), pattern
    )
    return f"(?U{flags}){translated}"


def find_pattern_error(spark: SparkSession, pattern: str) -> str | None:
    """Return an error message if the pattern is invalid for span matching, otherwise None.

    The pattern is compiled on the JVM, where it will run, because Python's regex syntax differs.
    """
    try:
        compiled = spark._jvm.java.util.regex.Pattern.compile(
            to_unicode_regex(pattern, "i")
        )
    except IllegalArgumentException as error:
        return str(error).splitlines()[0].split(" near index")[0]
    for text in _PROBE_TEXTS:
        matcher = compiled.matcher(text)
        while matcher.find():
            if not matcher.group():
                return "Matches empty text"
    return None


def find_backtracking_risk(spark: SparkSession, pattern: str) -> str | None:
    """Statically check a valid pattern for exponential backtracking; return the reason or None."""
    ambiguity = ambiguous_repeat(pattern, partial(_match_character_set, spark))
    return (
        ambiguity
        and f"The repeat {ambiguity.repeat} can match {ambiguity.text!r} in several ways"
    )


@lru_cache
def _match_character_set(spark: SparkSession, atom: str) -> int:
    """Return a bitmask of the `ALPHABET` characters that a class or escape matches on the JVM.

    Matching is case-insensitive, as it is when texts are scanned.
    """
    compiled = spark._jvm.java.util.regex.Pattern.compile(to_unicode_regex(atom, "i"))
    unmatched = set(compiled.matcher(ALPHABET).replaceAll(""))
    return int(
        "".join("10"[character in unmatched] for character in reversed(ALPHABET)), 2
    )
