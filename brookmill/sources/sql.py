"""Parameterized SQL with paths, table names and values bound from job parameters."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from brookmill.sqltext import quote
from brookmill.storage import escape_glob


def file_table_identifier(file_format: str, path: str) -> str:
    """Return the SQL identifier for querying a file or folder directly, with schema inference."""
    return f"{quote(file_format)}.{quote(escape_glob(path))}"


def run_sql(
    spark: SparkSession, statement: str, parameters: Mapping[str, Any]
) -> DataFrame:
    """Run a statement, binding `:name` to a value and `IDENTIFIER(:name)` to a table or `file_table_identifier`.

    Spark binds the parameters after parsing, which prevents SQL injection.
    """
    return spark.sql(statement, args=dict(parameters))
