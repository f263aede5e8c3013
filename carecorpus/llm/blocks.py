"""Apply array functions to a DataFrame in size-bounded blocks to limit memory use per task."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

Columns = Sequence[pa.Array | np.ndarray | list]

# Row-level transforms are fastest when a block fits in CPU cache; counting favours larger blocks.
ROW_BLOCK_BYTES = 2**20
CORPUS_BLOCK_BYTES = 4 * 2**20

_LOW_MEMORY_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(CORPUS_BLOCK_BYTES),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@contextmanager
def lean_actions(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches at one block and clean up shuffle files after each action.

    These settings are session-scoped, so they also affect concurrent jobs in the same session.
    Lazy results evaluated after exit keep the cap if the session was created by `build_session`.
    """
    original_conf = {name: spark.conf.get(name) for name in _LOW_MEMORY_CONF}
    for name, value in _LOW_MEMORY_CONF.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def make_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch, casting each column to its type in the schema."""
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def add_columns(
    df: DataFrame, input_col: str, compute: Callable[[pa.Array], Columns], ddl: str
) -> DataFrame:
    """Add or replace columns by applying `compute` to blocks of a string or binary column.

    Nulls are passed to `compute` as empty values. Invalid UTF-8 in strings is replaced with U+FFFD.
    """
    added_schema = arrow_schema(ddl)
    passthrough_cols = df.drop(*added_schema.names).columns
    # Rename columns by position, since the original names may contain special characters.
    positional_df = _with_valid_utf8(df, input_col).toDF(
        *(f"_{i}" for i in range(len(df.columns)))
    )
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name in passthrough_cols
    ]
    input_index = [name.lower() for name in df.columns].index(input_col.lower())
    schema = StructType(
        [
            *(positional_df.schema[i] for i in passthrough_indices),
            *StructType.fromDDL(ddl),
        ]
    )
    names = schema.names

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_bytes(batches, input_index, ROW_BLOCK_BYTES):
            computed = make_record_batch(
                compute(block.column(input_index).fill_null("")), added_schema
            )
            yield pa.record_batch(
                [*block.select(passthrough_indices).columns, *computed.columns],
                names=names,
            )

    return positional_df.mapInArrow(append_columns, schema).toDF(
        *passthrough_cols, *added_schema.names
    )


def map_documents(
    documents: DataFrame,
    compute: Callable[[np.ndarray, pa.Array], Columns],
    ddl: str,
    block_bytes: int = CORPUS_BLOCK_BYTES,
) -> DataFrame:
    """Apply `compute` to the document ids and texts of each block. Ids must not be null."""
    schema = arrow_schema(ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_bytes(batches, 1, block_bytes):
            ids, texts = block.columns
            yield make_record_batch(
                compute(ids.to_numpy(), texts.fill_null("")), schema
            )

    texts_df = _with_valid_utf8(
        documents.selectExpr("bigint(doc_id) AS doc_id", "text"), "text"
    )
    return texts_df.mapInArrow(map_batches, ddl)


def _with_valid_utf8(df: DataFrame, col_name: str) -> DataFrame:
    if isinstance(df.select(col_name).schema[0].dataType, BinaryType):
        return df
    return df.withColumn(col_name, F.make_valid_utf8(F.col(col_name).cast("string")))


def split_batches_by_bytes(
    batches: Iterator[pa.RecordBatch], column_index: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield balanced, non-empty slices of whole rows with about `block_bytes` in the column."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch.column(column_index)).fill_null(0).to_numpy()
        )
        total = cumulative_bytes.max(initial=0) + 1
        starts = np.flatnonzero(
            np.diff(cumulative_bytes * round(total / block_bytes) // total, prepend=-1)
        )
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)
