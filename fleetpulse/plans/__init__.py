"""Predefined queries over a directory of input tables, each a function of `(spark, data_dir)`.

Queries with very wide schemas return their main columns by default, or all with `full=True`.
Queries that write take an `output` directory, which defaults to a new temporary directory.
Maintenance jobs also run in a temporary directory, on a copy of the history. The input is never
modified.

Each `<name>_sql` module is a DuckDB SQL reference implementation of `<name>`, used by the tests.
"""
