"""Predefined jobs and reports over the standard tables.

Each takes a SparkSession and the data directory, and returns a DataFrame. Jobs that write files do
so under `spark.checkpoint.dir`. Each `*_sql` module holds the DuckDB reference queries for the
corresponding PySpark module, and the tests compare their results.
"""
