"""Predefined pipelines that run on a directory of input tables.

Each plan is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Plans that save tables
write them to a new directory under ``spark.checkpoint.dir`` and return the data read back. Where an exact
result can be specified, a ``*_SQL`` constant next to the plan holds the equivalent DuckDB query for tests.
"""
