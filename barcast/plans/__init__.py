"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write results also take an `output` directory, which defaults to a new directory under
`spark.checkpoint.dir`. The `*_sql` modules hold equivalent DuckDB reference queries, which the
tests use to verify the results.
"""
