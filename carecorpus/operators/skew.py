"""Aggregation, deduplication and joins that tolerate skewed keys."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from carecorpus.frames import aggregate, derive
from carecorpus.functions.sql import Sql, identifier
from carecorpus.storage import materialize

ROWS_PER_SALT = 2_000


def keep_latest_version(df: DataFrame, key: Sequence[str], version: Sql) -> DataFrame:
    """Return the row with the highest version for each key.

    Uses an aggregate instead of a window so that partial aggregation reduces a hot key to one row
    per task before the shuffle.
    """
    value_columns = ", ".join(
        identifier(name) for name in df.columns if name not in key
    )
    latest_df = aggregate(
        df, key, _winner=f"max_by(struct({value_columns}), {version})"
    )
    return latest_df.selectExpr("* EXCEPT (_winner)", "_winner.*")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame, assuming rows with equal keys are identical.

    Spark deduplicates map-side only for batch queries. For streams, each Arrow batch is
    deduplicated first so that a burst of redeliveries does not overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    pre_deduped_df = (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    )
    return pre_deduped_df.dropDuplicates([key])


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    row_id: Sql,
    rows_per_salt: int = ROWS_PER_SALT,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-one inner join, salting the hot keys of `skewed_df` by `row_id`.

    Adaptive query execution detects skew from join input bytes, so it misses many narrow rows
    matching one wide row. This function first counts rows per key, unless `sizes` provides the
    counts in `_rows`, then replicates each hot key's lookup row once per salt. All other keys join
    normally.
    """
    if sizes is None:
        sizes = aggregate(skewed_df, key, _rows="count(*)")
    hot_key_sizes = sizes.filter(f"_rows > {rows_per_salt}")
    salt_counts = hot_key_sizes.selectExpr(
        *key, f"int(ceil(_rows / {rows_per_salt})) AS _salts"
    )
    # Materializing gives Spark an accurate size, so it broadcasts the hot keys only if they fit.
    hot_keys = materialize(salt_counts, "hot-keys")

    def with_salt(df: DataFrame, salt_expr: Sql) -> DataFrame:
        joined_df = df.join(hot_keys, list(key), "left").fillna({"_salts": 1})
        return derive(joined_df, _salt=salt_expr).drop("_salts")

    salted_df = with_salt(skewed_df, f"pmod(hash({row_id}), _salts)")
    replicated_df = with_salt(lookup_df, "explode(sequence(0, _salts - 1))")
    # Force a sort-merge join: broadcasting `skewed_df` would put each hot key back in one task.
    return salted_df.join(replicated_df.hint("merge"), [*key, "_salt"]).drop("_salt")
