"""Read a large CSV file in parallel, even if its quoted fields contain line breaks.

Spark reads a multiline CSV file in one task because it cannot tell whether a block starts inside
quotes. Under RFC 4180, a block does so if and only if an odd number of quotes precede it. The first
scan counts the quotes per block, and the second joins each block's lines into records. Only records
that span blocks or Arrow batches are shuffled; a third scan selects their fragments.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecorpus.frames import aggregate, with_columns_no_pushdown, derive
from carecorpus.functions.sql import literal
from carecorpus.sources.positions import (
    BLOCK_KEY_COLUMNS,
    BLOCKS_CHANGED_ERROR,
    with_file_positions,
)
from carecorpus.storage import materialize

# Limits the broadcast table, which has one row per block. Allows 128 TB at the default block size.
MAX_BLOCKS = 2**20

# Matches a field and its trailing comma, anchored to the end of the previous match.
_FIELD_PATTERN = r'\G((?:"[^"]*+")++|[^",]*+),'
_UNQUOTED_FIELD_EXPR = """if(startswith(field, '"'),
    replace(substr(field, 2, length(field) - 2), '""', '"'), nullif(field, ''))"""
_QUOTE_COUNT_EXPR = """octet_length(value) - octet_length(replace(value, '"'))"""
_FRAGMENT_SCHEMA = (
    "_file string, _block bigint, _block_bytes bigint, _record bigint,"
    " value string, opens boolean, closes boolean"
)


def read_in_blocks(
    spark: SparkSession, paths: list[str], line_end: str, cells: Sequence[str]
) -> DataFrame:
    """Read all records, including headers, into the string columns `cells`, with file positions.

    Unquoted empty fields are null, and empty lines are skipped. `_corrupt` is non-null if a record
    has the wrong number of fields or a quote inside an unquoted field. A file with an odd number
    of quotes raises immediately. A compressed file may be read as a single block.
    """
    lines_df = derive(
        with_file_positions(spark.read.text(paths, lineSep=line_end)),
        quotes=_QUOTE_COUNT_EXPR,
    )
    blocks_df = _count_preceding_quotes(lines_df)
    if blocks_df.count() > MAX_BLOCKS:
        raise ValueError(
            "The files have too many blocks; raise spark.sql.files.maxPartitionBytes"
        )
    joined_df = derive(
        lines_df.join(F.broadcast(blocks_df), BLOCK_KEY_COLUMNS, "left"),
        earlier=f"coalesce(earlier, {BLOCKS_CHANGED_ERROR})",
        value="make_valid_utf8(value)",
    )
    fragments_df = joined_df.mapInArrow(
        partial(_join_lines_into_fragments, line_end), _FRAGMENT_SCHEMA
    )
    records = _merge_fragments(fragments_df, line_end).filter("value != ''")
    terminated_df = derive(records, value="concat(value, ',')")
    fields_df = with_columns_no_pushdown(
        terminated_df, fields=f"regexp_extract_all(value, {literal(_FIELD_PATTERN)}, 1)"
    )
    is_valid = (
        f"size(fields) = {len(cells)} AND concat(array_join(fields, ','), ',') = value"
    )
    return with_columns_no_pushdown(
        fields_df, texts=f"transform(fields, field -> {_UNQUOTED_FIELD_EXPR})"
    ).selectExpr(
        *BLOCK_KEY_COLUMNS,
        "_record",
        *(f"get(texts, {index}) AS {cell}" for index, cell in enumerate(cells)),
        f"if({is_valid}, NULL, '') AS _corrupt",
    )


def with_record_positions(records: DataFrame) -> DataFrame:
    """Renumber filtered `read_in_blocks` records to match the columns of `with_file_positions`."""
    row_number_expr = f"bigint(row_number() OVER (PARTITION BY {', '.join(BLOCK_KEY_COLUMNS)} ORDER BY _record))"
    return derive(records, _serial=row_number_expr).drop("_record")


def _count_preceding_quotes(lines_df: DataFrame) -> DataFrame:
    """Count the quotes preceding each block in its file, as `earlier`. No text is materialized."""
    blocks_df = derive(
        aggregate(lines_df, BLOCK_KEY_COLUMNS, quotes="sum(quotes)"),
        total="sum(quotes) OVER (PARTITION BY _file)",
        so_far="sum(quotes) OVER (PARTITION BY _file ORDER BY _block)",
    )
    error_expr = "raise_error(concat('A quote is never closed in ', _file))"
    preceding_quotes = f"if(total % 2 = 0, so_far - quotes, {error_expr}) AS earlier"
    return materialize(
        blocks_df.selectExpr(*BLOCK_KEY_COLUMNS, preceding_quotes), "block-quotes"
    )


def _join_lines_into_fragments(
    line_end: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's record fragments, flagging whether each `opens` or `closes` its record."""
    current_block, quote_count = None, 0
    for lines in chain.from_iterable(map(_split_by_block, batches)):
        if (
            block_key := [lines[name][0].as_py() for name in BLOCK_KEY_COLUMNS]
        ) != current_block:
            current_block = block_key
            quote_count = lines["earlier"][0].as_py()
        cumulative_quotes = quote_count + np.cumsum(
            np.append(0, lines["quotes"].to_numpy())
        )
        outside_quotes = cumulative_quotes % 2 == 0
        quote_count = cumulative_quotes[-1]
        offsets = np.r_[0, np.flatnonzero(outside_quotes[1:-1]) + 1, len(lines)].astype(
            np.int32
        )
        values = pc.binary_join(
            pa.ListArray.from_arrays(offsets, lines["value"]), line_end
        )
        starts = lines.select([*BLOCK_KEY_COLUMNS, "_serial"]).take(offsets[:-1])
        columns = (
            *starts.columns,
            values,
            outside_quotes[offsets[:-1]],
            outside_quotes[offsets[1:]],
        )
        yield pa.record_batch(
            list(columns), [*BLOCK_KEY_COLUMNS, "_record", "value", "opens", "closes"]
        )


def _split_by_block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    key_changes = [
        np.asarray(pc.not_equal(batch[name][1:], batch[name][:-1]))
        for name in BLOCK_KEY_COLUMNS
    ]
    offsets = [
        0,
        *(np.flatnonzero(np.any(key_changes, axis=0)) + 1).tolist(),
        len(batch),
    ]
    return (batch[start:end] for start, end in pairwise(offsets) if end > start)


def _merge_fragments(fragments_df: DataFrame, line_end: str) -> DataFrame:
    """Merge fragments into complete records, assigning each to the block where it starts."""
    complete_df = fragments_df.filter("opens AND closes").select(
        *BLOCK_KEY_COLUMNS, "_record", "value"
    )
    group_id_expr = "sum(int(opens)) OVER (PARTITION BY _file ORDER BY _block, _record)"
    sorted_values = "sort_array(collect_list(struct(_block, _record, value))).value"
    merged_df = aggregate(
        derive(fragments_df.filter("NOT (opens AND closes)"), seam=group_id_expr),
        ["_file", "seam"],
        place="min(struct(_block, _block_bytes, _record))",
        value=f"array_join({sorted_values}, {literal(line_end)})",
    )
    return complete_df.union(merged_df.select("_file", "place.*", "value"))
