"""Detect licences by the digest of their canonical text, using only Spark SQL functions.

Texts that differ only in case, spacing, line breaks, punctuation, list markers, copyright
statements or equivalent spellings share a canonical form. Changing a clause changes the form.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecorpus.frames import (
    aggregate,
    collect_bounded,
    with_columns_no_pushdown,
    create_local_df,
)
from carecorpus.functions.sql import Sql, is_in, literal
from carecorpus.functions.text import replace_matches
from carecorpus.llm.license_digests import LONG_LICENSE_DIGESTS
from carecorpus.llm.license_texts import get_builtin_license_texts

MAX_KNOWN_TEXTS = 200_000
MAX_OPENINGS = 10_000

# Maps variant to canonical spellings, as they appear after spaces and punctuation are removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
    "wilful": "willful",
}

_DIGESTS = "license string, opening string, size int, digest string"
_OPENING_CHARS = 8

# Whitespace between two words, including any comment markers at the start of a line.
_GAP = r"[^\p{L}\p{N}]{1,80}"
_RESERVATION = f"all{_GAP}rights{_GAP}reserved"
# Typical first words of the licence terms that follow a copyright statement.
_TERMS = (
    f"permission|redistribution|everyone|spdx|(?:licen[cs]ed|released|distributed){_GAP}under"
    f"|this{_GAP}(?:file|is|library|program|project|software|source|work)"
)
# A copyright statement ends at the terms if they are in the same paragraph, else at end of line.
_COPYRIGHT = (
    r"(?:copyright[\s:#*/]*+(?:\(c\)|©|\d{4}|[<\[])|©|\(c\) *+\d{4})"
    rf"(?:(?:(?!\n\s*\n)(?s:.)){{0,200}}?(?:{_RESERVATION}|(?={_GAP}(?:{_TERMS})\b))"
    rf"|[^\n]*+(?:{_GAP}{_RESERVATION})?)"
)
# A list marker follows the end of a sentence or clause, regardless of line breaks.
_LIST_MARKER = r"([.:;][^\p{L}\p{N}.:;]*+)(?<=[\s(])(?:\d(?=\.\s)|[a-z\d](?=\)\s))"
_PUNCTUATION = r"[^a-z\n\p{L}\p{N}]++"


def read_license_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Read `(license, text)` rows from a folder of files named `<license>` or `<license>.txt`."""
    return spark.read.text(folder, wholetext=True).selectExpr(
        r"regexp_replace(_metadata.file_name, '\\.txt$', '') AS license",
        "value AS text",
    )


def compute_license_digests(texts: DataFrame) -> DataFrame:
    """Compute the canonical form's `opening`, `size` and `digest` for `(license, text)` rows."""
    canonical_df = with_columns_no_pushdown(
        texts.select("license", "text"), text=_join_lines(_normalise_lines("text"))
    )
    return canonical_df.filter("text != ''").selectExpr(
        "license",
        f"left(text, {_OPENING_CHARS}) AS opening",
        "octet_length(text) AS size",
        "sha2(text, 256) AS digest",
    )


def load_default_digests(spark: SparkSession) -> DataFrame:
    """Load the built-in licence digests: common full texts, file headers and one-line notices."""
    texts_df = create_local_df(
        spark, get_builtin_license_texts(), "license string, text string"
    )
    return compute_license_digests(texts_df).union(
        create_local_df(spark, LONG_LICENSE_DIGESTS, _DIGESTS)
    )


def find_licenses(
    documents: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Match each whole `text`, line and range of paragraphs against `known_licenses`.

    `known_licenses` holds `(license, text)` rows or their digests. Matches are merged across rows
    that share a `doc_id`, and rows with a null `doc_id` are dropped. Returns one row per `doc_id`:

    - `text_license`: the licence that matches the whole text, or null.
    - `licenses`: the sorted, distinct licences of the text, its paragraphs and its lines.
    - `n_licenses`: the number of distinct licences.
    - `text_digest`: the SHA-256 of the text's canonical form.

    If several values qualify, the minimum name or digest is returned. Texts that are null, empty or
    only punctuation match nothing.
    """
    if known_licenses is None:
        known_licenses = load_default_digests(documents.sparkSession)
    elif known_licenses.count() > MAX_KNOWN_TEXTS:
        raise ValueError(f"There are more than {MAX_KNOWN_TEXTS:,} known licence texts")
    elif "text" in known_licenses.columns:
        known_licenses = compute_license_digests(known_licenses)
    texts_df = documents.select("doc_id", "text").filter("doc_id IS NOT NULL")
    normalised_df = with_columns_no_pushdown(texts_df, text=_normalise_lines("text"))
    delimited_paragraphs = _join_lines(r"replace(text, '\n\n', ' ')")
    paragraphs_df = with_columns_no_pushdown(
        normalised_df,
        paragraphs=f"array_remove(split({delimited_paragraphs}, ' '), '')",
    )
    candidates_expr = rf"""array_distinct(concat(
        array({_normalise_spelling("array_join(paragraphs, '')")}),
        {_candidate_paragraph_ranges(known_licenses)},
        split({_normalise_spelling("text")}, '\n')
    ))"""
    candidates_df = paragraphs_df.selectExpr(
        "doc_id", f"posexplode({candidates_expr}) AS (position, part)"
    )
    digests_df = candidates_df.selectExpr(
        "doc_id", "position = 0 AS is_whole", "sha2(part, 256) AS digest"
    )
    joined_df = digests_df.join(
        F.broadcast(known_licenses.select("digest", "license")), "digest", "left"
    )
    return aggregate(
        joined_df.filter("is_whole OR license IS NOT NULL"),
        ["doc_id"],
        text_license="min(license) FILTER (WHERE is_whole)",
        licenses="sort_array(collect_set(license))",
        n_licenses="size(collect_set(license))",
        text_digest="min(digest) FILTER (WHERE is_whole)",
    )


def _normalise_lines(text: Sql) -> Sql:
    """Strip copyrights and list markers, keeping only lowercase letters, numbers and newlines."""
    expr = rf"concat('.\n', lower(coalesce({text}, '')))"
    expr = replace_matches(expr, _COPYRIGHT, ".", cues=("copyright", "©", "(c)"))
    expr = f"replace(replace({replace_matches(expr, _LIST_MARKER, '$1')}, ' ', ''), '&', 'and')"
    return replace_matches(expr, _PUNCTUATION, "")


def _join_lines(lines: Sql) -> Sql:
    """Remove newlines before normalising spelling, since a variant may span a line break."""
    return _normalise_spelling(rf"replace({lines}, '\n', '')")


def _normalise_spelling(expr: Sql) -> Sql:
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        expr = f"replace({expr}, '{variant}', '{canonical}')"
    return expr


def _candidate_paragraph_ranges(known_digests: DataFrame) -> Sql:
    """Build an expression for the ranges of `paragraphs` that could match a known licence.

    Each range starts at a paragraph with a known text's prefix and extends to that text's size.
    """
    sizes_df = aggregate(known_digests, ["opening"], sizes="collect_set(size)")
    prefix_rows = collect_bounded(
        sizes_df, MAX_OPENINGS, "The table of the known licences' openings"
    )
    sizes_by_prefix = dict(prefix_rows) or {"": [1]}
    prefix_expr = f"left(first, {_OPENING_CHARS})"
    merge_expr = "if(octet_length(run) < size, concat(run, next), run)"
    range_expr = _normalise_spelling(
        f"aggregate(slice(paragraphs, at + 1, size), '', (run, next) -> {merge_expr})"
    )
    ranges_expr = (
        f"transform({literal(sizes_by_prefix)}[{prefix_expr}], size -> {range_expr})"
    )
    ranges_lambda = f"(first, at) -> if({is_in(prefix_expr, sizes_by_prefix)}, {ranges_expr}, array())"
    return f"flatten(transform(paragraphs, {ranges_lambda}))"
