"""Predefined queries: functions that take `(spark, folder)` and read a folder of landed tables.

Each query runs all its upstream steps. Queries that wrap a job run it against a scratch folder
and return its output, so they serve as dry runs. Where a result can be expressed in SQL, `sql/`
holds an equivalent DuckDB statement that the tests use as a reference.
"""
