"""Batch jobs and reports.

Modules contain two kinds of function. Jobs take a `Namespace`, update its tables and are called by a scheduler.
Queries take `(spark, data_dir)`, read a directory of input tables and return a DataFrame. A query that writes
data runs the job in a new namespace, so the inputs are never modified.

Each sibling `*_sql` module provides a DuckDB SQL reference implementation for the tests to compare against.
"""
