"""Test helpers for running SQL in DuckDB, comparing DataFrames and building test data."""

import contextlib
import io
import json
import math
import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecorpus.frames import create_local_df
from carecorpus.operators.sampling import SplitRatios


@cache
def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return pa.table(connection.sql(statement))


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by non-float values with floats as tiebreakers."""
    if columns:
        table = table.select(list(columns))
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return sort_rows([tuple(row.values()) for row in table.to_pylist()])


def sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    """Sort rows in the same order as `collect_sorted_rows`."""
    return sorted(rows, key=_sort_key)


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Sequence[tuple]) -> None:
    """Assert that rows match in any order, comparing floats to six decimal places."""
    rows = collect_sorted_rows(actual)
    for actual_row, expected_row in zip(rows, sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(rows) == len(expected), f"{len(rows)} rows instead of {len(expected)}"


def assert_dataframes_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match."""
    table = actual.toArrow()
    assert table.schema.names == expected.schema.names, table.schema.names
    assert (
        table.schema.types == expected.schema.types
    ), f"{table.schema}\n!=\n{expected.schema}"
    assert_rows_equal(table, collect_sorted_rows(expected))


def random_texts(
    fragments: Sequence[str], count: int, longest: int, seed: int = 0
) -> list[str]:
    """Generate reproducible random texts, each joining up to `longest` edge-case fragments."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, longest))) for _ in range(count)
    ]


def evaluate_expression(
    spark: SparkSession, expression: str, texts: Sequence[str | None]
) -> list:
    """Evaluate a SQL expression over the `text` column and return results in input order."""
    df = create_local_df(spark, enumerate(texts), "number int, text string")
    return [row[1] for row in sorted(df.selectExpr("number", expression).collect())]


def make_record_line(question: str, answer: str, source: str) -> str:
    """Serialize a question-answer pair as a JSON Lines record."""
    return json.dumps(
        {"text": f"Question: {question}\nAnswer: {answer}", "source": source}
    )


def read_json_lines(folder: Path) -> list[dict]:
    """Recursively read the records in the JSON Lines part files under `folder`."""
    files = sorted(folder.rglob("part-*.json"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def split_sizes(sources: Iterable[str]) -> Counter:
    """Return the expected row count per (split, source), given the source of each row."""
    source_counts = Counter(sources)
    expected_counts = Counter()
    for source, (train_end, validation_end) in (
        SplitRatios().cuts(source_counts).items()
    ):
        expected_counts["train", source] = train_end
        expected_counts["validation", source] = validation_end - train_end
        expected_counts["test", source] = source_counts[source] - validation_end
    return +expected_counts


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by `df.explain()`."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", stdout.getvalue())
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


class RowCounter:
    """Counts the rows Spark reads from DataFrames wrapped with `watched`, across all actions."""

    def __init__(self, spark: SparkSession):
        self._rows = accumulator = spark.sparkContext.accumulator(0)
        self._passes = F.udf(lambda _: accumulator.add(1) or True, "boolean")

    def watched(self, df: DataFrame, column: str) -> DataFrame:
        """Add a pass-through filter on `column` that counts each row it evaluates."""
        return df.filter(self._passes(column))

    @property
    def rows(self) -> int:
        """The number of rows read so far."""
        return self._rows.value


def count_cached_tables(spark: SparkSession) -> int:
    """Return the number of persisted RDDs."""
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=5e-7)
    return got == wanted
