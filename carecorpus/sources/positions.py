"""Generate row numbers for files that have no ID column."""

from pyspark.sql import DataFrame

from carecorpus.frames import aggregate, derive
from carecorpus.storage import materialize

BLOCK_KEY_COLUMNS = ["_file", "_block", "_block_bytes"]
BLOCKS_CHANGED_ERROR = (
    "raise_error('The files changed, or were split differently, between two scans')"
)


def with_file_positions(raw_df: DataFrame) -> DataFrame:
    """Add each row's file path (`_file`) and position. Call this directly on a file scan."""
    return raw_df.selectExpr(
        "*",
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _block",
        "_metadata.file_block_length AS _block_bytes",
        "monotonically_increasing_id() AS _serial",
    )


def number_in_file_order(df: DataFrame, output_col: str) -> DataFrame:
    """Number the rows of `with_file_positions` from 1, ordered by file path and then position.

    One scan counts the rows per file block. Only these counts are materialized and sorted, never
    the text. Unless `df` is materialized, later scans must split the files identically; set
    `spark.sql.files.minPartitionNum` to ensure this on an autoscaling cluster. If the splits
    differ, the job fails instead of producing incorrect row numbers.
    """
    blocks_df = aggregate(
        df, BLOCK_KEY_COLUMNS, _first="min(_serial)", _last="max(_serial)"
    )
    cumulative_count = "sum(_last - _first + 1) OVER (ORDER BY _file, _block)"
    offsets_df = derive(blocks_df, _offset=f"{cumulative_count} - _last")
    # Materialize the offsets so Spark knows their size and broadcasts them only if they are small.
    joined_df = df.join(
        materialize(offsets_df, "block-offsets"), BLOCK_KEY_COLUMNS, "left"
    )
    row_number_expr = f"if(_serial BETWEEN _first AND _last, _serial + _offset, {BLOCKS_CHANGED_ERROR})"
    temp_columns = set(offsets_df.columns) - {"_file"}
    return derive(joined_df, **{output_col: row_number_expr}).drop(
        *temp_columns, "_serial"
    )
