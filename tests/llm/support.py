"""Synthetic data and helpers for testing the training-text operators."""

import random
import re
import struct
from collections.abc import Callable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support import collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "É é\xa0x   😀 \x00 \x1c 𝒜́",
    "x" * 5_000,
    "same words again\nsame words again\n\n\nsame words again\r\n",
]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def prose(num_words: int, seed: int, vocabulary: int = 5_000) -> str:
    """Generate a text of random words that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def ids_of(packed_ids: bytes) -> list[int]:
    """Unpack little-endian uint32 token IDs from a binary value."""
    return list(struct.unpack(f"<{len(packed_ids) // 4}I", packed_ids))


def read_column_by_doc_id(
    data_dir: str, table_name: str, column: str
) -> dict[int, object]:
    """Read one column of a Parquet table into a dict keyed by `doc_id`."""
    return dict(
        collect_sorted_rows(
            pq.read_table(f"{data_dir}/{table_name}.parquet"), "doc_id", column
        )
    )


def assert_is_row_operator(
    table: Callable, operator: Callable[[DataFrame], DataFrame]
) -> None:
    """Assert that `operator` behaves as a row-wise transformation.

    It must handle empty input, keep duplicate and null-ID rows, and overwrite conflicting columns.
    """
    empty_df = operator(table([], DOCUMENT_SCHEMA))
    assert empty_df.isEmpty()
    added_cols = [name for name in empty_df.columns if name not in ("doc_id", "text")]
    df = table(
        [(1, "some text"), (1, "some text"), (None, None)], DOCUMENT_SCHEMA
    ).coalesce(1)
    conflicting_cols = [f"'old' AS {name.upper()}" for name in added_cols]
    result_df = operator(df.selectExpr("*", "7 AS _0", "8 AS `a.b`", *conflicting_cols))
    assert sorted(result_df.columns) == sorted([*empty_df.columns, "_0", "a.b"])
    expected = [(None, None, 7, 8), (1, "some text", 7, 8), (1, "some text", 7, 8)]
    assert (
        collect_sorted_rows(result_df.toArrow(), "doc_id", "text", "_0", "a.b")
        == expected
    )
