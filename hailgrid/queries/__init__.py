"""Built-in queries over a directory that stores each feed as ``<feed>.parquet``. All take ``(spark, data_dir)``.

Queries that wrap a full job write to a new scratch directory and return the job's main table. Queries that can
be expressed in SQL have a DuckDB reference statement alongside them, which the tests use to verify their results.
"""
