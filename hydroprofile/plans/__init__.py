"""End-to-end Spark jobs.

Most take a SparkSession and a data directory and return a DataFrame. Jobs that write results
also take ``output``, which defaults to a temporary directory on shared storage that exists for
the lifetime of the application. The jobs in ``exports`` read CSV files instead.

Each ``_SQL`` constant is a DuckDB reference query for the job above it, written independently
of the Spark code. The tests compare their results.
"""
