"""Predefined queries over a directory of the bank's tables, each taking ``(spark, data_dir)``.

The input directory is never modified. Queries that run a job write to a new location in the
session's shared scratch directory and return the stored result. Each module has a companion
``*_sql`` module with an independent DuckDB SQL implementation that the tests use as a reference.
"""
