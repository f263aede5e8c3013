"""Tests that each query with a same-named reference SQL statement matches its DuckDB result."""

import importlib

import pytest

from tests.support import assert_dataframes_equal, run_sql

QUERY_MODULES = (
    "corpus",
    "deidentification",
    "training",
    "routing",
    "responses",
    "scoring",
    "streams",
)


def iter_queries_with_sql():
    for module_name in QUERY_MODULES:
        sql_module = importlib.import_module(f"carecorpus.queries.{module_name}_sql")
        for name, query in vars(
            importlib.import_module(f"carecorpus.queries.{module_name}")
        ).items():
            if callable(query) and name[0] != "_" and hasattr(sql_module, name.upper()):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(("query", "statement"), list(iter_queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    expected = run_sql(statement, data_dir)
    assert expected.num_rows > 0
    assert_dataframes_equal(query(spark, data_dir), expected)
