"""Batch jobs.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame; ``data_dir`` contains
the register's tables. A job that publishes files also takes ``output_dir`` and writes to named
subdirectories of it, or to scratch space if none is given.

A ``.sql`` file named after a job contains the equivalent DuckDB query, used as a test reference.
"""
