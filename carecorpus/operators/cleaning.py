"""Merge raw sources into one table of pairs, then deduplicate and validate it."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from carecorpus.constants import (
    COUNSELLING_SOURCE,
    MEDICAL_SOURCE,
    PAIR_KEY,
    SOURCES,
    TEXT_FIELDS,
)
from carecorpus.frames import aggregate, derive
from carecorpus.functions.sql import Sql, identifier, literal
from carecorpus.functions.text import digest

# Only nulls count as missing; empty strings do not.
IS_COMPLETE = "(question IS NOT NULL AND answer IS NOT NULL)"


@dataclass(frozen=True)
class LengthBounds:
    """The inclusive ranges of accepted lengths, in code points."""

    question: tuple[int, int] = (10, 12_000)
    answer: tuple[int, int] = (20, 30_000)


def normalize_schema(
    raw: DataFrame,
    source: str,
    question: str = "question",
    answer: str = "answer",
    row_id: str = "row_id",
) -> DataFrame:
    """A dataset as `(source, row_id, question, answer)`, whatever its names' case and padding."""
    columns_by_normalized_name = {name.strip().lower(): name for name in raw.columns}

    def resolve_column(name: str) -> Sql:
        actual_name = columns_by_normalized_name.get(name.strip().lower())
        if actual_name is None:
            raise ValueError(
                f"Source {source!r} has no column {name!r}, only {raw.columns}"
            )
        return identifier(actual_name)

    return raw.selectExpr(
        f"{literal(source)} AS source",
        f"bigint({resolve_column(row_id)}) AS row_id",
        f"{resolve_column(question)} AS question",
        f"{resolve_column(answer)} AS answer",
    )


def union_sources(sources: Sequence[DataFrame]) -> DataFrame:
    """Union datasets that share the normalized schema."""
    return reduce(DataFrame.unionByName, sources)


def union_standard_sources(counselling: DataFrame, medical: DataFrame) -> DataFrame:
    """Normalize and union the counselling (`input` and `output` columns) and medical sources."""
    return union_sources(
        [
            normalize_schema(
                counselling, COUNSELLING_SOURCE, question="input", answer="output"
            ),
            normalize_schema(medical, MEDICAL_SOURCE),
        ]
    )


def drop_incomplete(pairs: DataFrame) -> DataFrame:
    """Drop the pairs with a null question or answer."""
    return pairs.filter(IS_COMPLETE)


def source_rank(sources: Sequence[str]) -> Sql:
    """Return SQL for the 0-based index of a row's source in `sources`. Unlisted ones fail the job."""
    when_clauses = " ".join(
        f"WHEN {literal(name)} THEN {rank}" for rank, name in enumerate(sources)
    )
    error_message = literal(f"A row's source is not among {', '.join(sources)}")
    return f"CASE source {when_clauses} ELSE raise_error({error_message}) END"


def aggregate_duplicates(
    pairs: DataFrame,
    sources: Sequence[str],
    by: Sequence[str] = TEXT_FIELDS,
    **aggregations: Sql,
) -> DataFrame:
    """Return one row per distinct pair, with its first `source` and `row_id` and `aggregations`.

    The first row is chosen by the order of `sources`, then by lowest id. Taking one minimum per
    source keeps the aggregation buffer fixed-width, so duplicates are hash-aggregated before the
    shuffle.
    """
    min_row_ids = [
        f"min(row_id) FILTER (WHERE _rank = {rank})" for rank in range(len(sources))
    ]
    return aggregate(
        derive(pairs, _rank=source_rank(sources)),
        by=by,
        source=f"get({literal(sources)}, min(_rank))",
        row_id=f"coalesce({', '.join(min_row_ids)})",
        **aggregations,
    )


def dedup_keep_first(pairs: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Deduplicate complete pairs by exact match, keeping the first row and counting `copies`."""
    groups = aggregate_duplicates(drop_incomplete(pairs), sources, copies="count(*)")
    return groups.select(*PAIR_KEY, *TEXT_FIELDS, "copies")


def pair_digest(secret: Sql = "''") -> Sql:
    """Return SQL for the SHA-256 digest of a complete pair's texts, prefixed with `secret`."""
    return digest(
        f"concat({secret}, ':', octet_length(question), ':', question, answer)"
    )


def with_lengths(pairs: DataFrame) -> DataFrame:
    """Add `question_length` and `answer_length`, in code points."""
    return derive(
        pairs, question_length="length(question)", answer_length="length(answer)"
    )


def first_copies(pairs: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Return the key and lengths of each row `dedup_keep_first` keeps, without shuffling texts."""
    with_digest = derive(with_lengths(drop_incomplete(pairs)), _digest=pair_digest())
    group_keys = "_digest", "question_length", "answer_length"
    return aggregate_duplicates(with_digest, sources, group_keys).drop("_digest")


def validate_pairs(
    pairs: DataFrame, bounds: LengthBounds = LengthBounds()
) -> DataFrame:
    """Add both lengths, a `valid` flag and the `reason` for a complete pair's first failed check."""
    reason = f"""CASE
        WHEN question_length NOT BETWEEN {bounds.question[0]} AND {bounds.question[1]}
            THEN concat('Question length out of range (', question_length, ')')
        WHEN answer_length NOT BETWEEN {bounds.answer[0]} AND {bounds.answer[1]}
            THEN concat('Answer length out of range (', answer_length, ')')
    END"""
    return derive(with_lengths(pairs), valid=f"{reason} IS NULL", reason=reason)


def get_rejected_pairs(validated: DataFrame) -> DataFrame:
    """Return the key and rejection reason of each invalid pair."""
    return validated.filter("NOT valid").select(*PAIR_KEY, "reason")


def get_first_rejected_pairs(
    validated: DataFrame, limit: int, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Return the first `limit` rows of `get_rejected_pairs`, ordered by source rank and then id."""
    ranked = derive(get_rejected_pairs(validated), _rank=source_rank(sources))
    return ranked.orderBy("_rank", "row_id").limit(limit).drop("_rank")
