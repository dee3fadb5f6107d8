"""Predefined queries over a directory of Parquet tables. Each is a function that takes ``(spark, data_dir)``.

Reports read the tables directly. Jobs that process files or modify a table are replayed: the tables are staged
as a landing zone or a curated table in a new scratch directory, the job runs there, and its output is read back.

Each ``*_sql`` module holds independent DuckDB SQL reference implementations of the queries in its sibling module.
"""
