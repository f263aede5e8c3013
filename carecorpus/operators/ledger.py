"""Track the outcome of every source row. Audit records hold no unredacted text or its digest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carecorpus.constants import PAIR_KEY, SOURCES, TEXT_FIELDS
from carecorpus.frames import aggregate, derive
from carecorpus.operators.cleaning import (
    aggregate_duplicates,
    pair_digest,
    source_rank,
    with_lengths,
)

HAS_FIRST_OCCURRENCE = "first_source IS NOT NULL"
IS_FIRST_OCCURRENCE = "(source <=> first_source AND row_id <=> first_row_id)"

_SALT_BITS = 12
_FIRST_OCCURRENCE_KEY = "first_source", "first_row_id"


def partition_by_salted_pair(pairs: DataFrame) -> DataFrame:
    """Return the row keys, repartitioned by `_pair` and a salt (`_part`) with 4,096 buckets."""
    salted = with_lengths(pairs).selectExpr(
        *PAIR_KEY,
        f"struct({pair_digest()} AS digest, question_length, answer_length) AS _pair",
        f"xxhash64(source, row_id) & {2**_SALT_BITS - 1} AS _part",
    )
    return salted.repartition("_pair", "_part")


def trace_duplicates(
    pairs: DataFrame, sources: Sequence[str] = SOURCES, salted: DataFrame | None = None
) -> DataFrame:
    """Return each row's key and text lengths, with its pair's `first_source` and `first_row_id`.

    Both are null for incomplete rows. Duplicates are salted into buckets and only the first row of
    each bucket is compared across buckets, so the job tolerates arbitrarily skewed pairs.

    Both sides of the join reuse one shuffle, so the texts are scanned once. Spark does not reuse
    the shuffle of a cached table, so if `pairs` is cached, also pass the cached output of
    `partition_by_salted_pair` as `salted`.
    """
    if salted is None:
        salted = partition_by_salted_pair(pairs)
    first_row = (
        f"min(struct({source_rank(sources)}, row_id, source)) OVER (PARTITION BY _pair)"
    )
    buckets = aggregate_duplicates(salted, sources, ["_pair", "_part"])
    first_occurrences = buckets.selectExpr(
        "_pair", "_part", f"nvl2(_pair.digest, {first_row}, NULL) AS _first"
    )
    return salted.join(first_occurrences, ["_pair", "_part"]).selectExpr(
        *PAIR_KEY,
        "_pair.question_length",
        "_pair.answer_length",
        "_first.source AS first_source",
        "_first.row_id AS first_row_id",
    )


def require_unique_keys(df: DataFrame) -> None:
    """Raise if a row ID is duplicated within a source, e.g. because a file was delivered twice."""
    if duplicate := aggregate(df, PAIR_KEY, rows="count(*)").filter("rows > 1").first():
        raise ValueError(
            f"Source {duplicate.source!r} has row {duplicate.row_id} more than once"
        )


def build_row_outcomes(
    lineage: DataFrame, rejected: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Return each source row with its `status`: `incomplete`, `duplicate`, `rejected` or `kept`.

    Duplicates reference their pair's first occurrence, rejected rows have a `reason`, and kept rows
    have their redacted texts and `split`. The inputs are unioned, so no join is needed.
    """
    status = f"if({HAS_FIRST_OCCURRENCE}, 'duplicate', 'incomplete') AS status"
    outcomes = lineage.filter(f"NOT {IS_FIRST_OCCURRENCE}").selectExpr(
        *PAIR_KEY, status, *_FIRST_OCCURRENCE_KEY
    )
    for df in (
        derive(rejected, status="'rejected'"),
        derive(accepted.select(*PAIR_KEY, *TEXT_FIELDS, "split"), status="'kept'"),
    ):
        outcomes = outcomes.unionByName(df, allowMissingColumns=True)
    return outcomes
