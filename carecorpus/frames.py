"""Small DataFrame helpers shared by all layers."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carecorpus.functions.sql import Sql, identifier


def derive(df: DataFrame, /, **columns: Sql) -> DataFrame:
    """Add or replace columns. An expression may reference columns added before it."""
    return df.selectExpr(_star_except(df, columns), *_alias_expressions(columns))


def with_columns_no_pushdown(df: DataFrame, /, **columns: Sql) -> DataFrame:
    """Add or replace expensive columns, blocking predicate pushdown so they are not recomputed.

    Spark pushes a filter below a projection by inlining the projected expression, once per
    reference. It cannot push one below a generator, so the columns come from a one-row generator.
    """
    generator_expr = f"inline(array(struct({', '.join(_alias_expressions(columns))})))"
    return df.selectExpr(_star_except(df, columns), generator_expr)


def aggregate(
    df: DataFrame, /, by: Sequence[str] = (), **aggregations: Sql
) -> DataFrame:
    """Group by the `by` columns and compute the named aggregations."""
    return df.groupBy(*map(F.expr, map(identifier, by))).agg(
        *map(F.expr, _alias_expressions(aggregations))
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small table, such as configuration; raise ValueError if it exceeds `max_rows`."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"{description} has more than {max_rows:,} rows")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small number of local rows.

    Passing them as Arrow embeds them in the query plan, so their size is known and they cost
    nothing to scan.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))
    return spark.createDataFrame(table)


def _alias_expressions(columns: Mapping[str, Sql]) -> list[Sql]:
    return [
        f"{expression} AS {identifier(name)}" for name, expression in columns.items()
    ]


def _star_except(df: DataFrame, names: Iterable[str]) -> Sql:
    excluded_cols = [identifier(name) for name in names if name in df.columns]
    return f"* EXCEPT ({', '.join(excluded_cols)})" if excluded_cols else "*"
