"""Batch jobs, organised by domain.

Transformations take and return DataFrames or operate on a warehouse; functions decorated with
``@job`` connect them to the input tables. Each domain's ``duckdb_sql`` module defines the
reference queries that the tests compare job output against.
"""
