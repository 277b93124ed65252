"""Query entry points. Each has the signature ``query(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a directory of plain Parquet tables and is never modified. Queries that run a full job use
a temporary store seeded with a copy of the tables they need.

Each module has a companion ``_sql`` module that implements the same queries independently in DuckDB SQL.
The tests compare the two.
"""
