"""Audit an export for data leakage between training and held-out records."""

from pyspark.sql import DataFrame

from carecorpus.operators.leakage import find_leaks, summarize_leaks
from carecorpus.sources.sinks import new_run


def audit_leakage(lines: DataFrame, output: str) -> DataFrame:
    """Write the `leaks` table from `find_leaks` and its `summary`; return the table."""
    with new_run(lines.sparkSession, output) as run:
        leaks = run.write_table("leaks", find_leaks(lines))
        run.write_report("summary", summarize_leaks(leaks))
    return leaks
