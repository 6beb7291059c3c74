"""Named queries over a data directory. Each takes ``(spark, sf_dir)`` and returns a DataFrame.

A query that wraps a job runs it in a new workspace under the shared directory and returns
the job's output. Queries expressible in plain SQL have an equivalent DuckDB statement
named ``<NAME>_SQL``, and the tests compare the two results.
"""
