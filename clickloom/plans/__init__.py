"""Batch jobs and reports composed from sources and operators.

Each ``x_sql`` module contains DuckDB reference queries for module ``x``. The queries are
written for clarity rather than scale, and the tests validate the Spark jobs against them.
"""
