"""Bookstore data jobs, with one package per domain.

In each package, `jobs` operates on caller-supplied DataFrames, directories and tables. `queries` runs those jobs
on a directory of the datasets defined in `datasets`, and `duckdb_sql` holds independent reference queries for tests.
"""
