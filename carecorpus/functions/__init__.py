"""Row-level expressions. None of them shuffles, so all work on batch and streaming DataFrames.

They take and return Spark SQL strings, for `selectExpr`, `where` or `functions.expr`. Building a
plan this way takes one JVM call per column instead of a dozen per operator, which saves seconds
for each job and for each micro-batch that rebuilds its plan. Values are interpolated only through
`sql.literal`. The few functions that need a Python UDF return a `Column`.
"""
