"""Metadata lookup and profiling for catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brookmill.sqltext import literal, quote


def get_table_details(spark: SparkSession, table_name: str) -> dict[str, str]:
    """Return a table's catalog metadata, with keys such as `Location`, `Provider` and `Comment`."""
    rows = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": table_name}
    ).collect()
    labels = [row.col_name for row in rows]
    return {
        row.col_name: row.data_type
        for row in rows[labels.index("# Detailed Table Information") + 1 :]
    }


def describe_columns(spark: SparkSession, table_name: str) -> DataFrame:
    """Return `column_name`, `ordinal`, `data_type` and the table's `location`, using only catalog metadata."""
    columns = ", ".join(
        f"({entry})" for entry in _column_entries(spark.table(table_name))
    )
    location = literal(get_table_details(spark, table_name)["Location"])
    return spark.sql(
        f"SELECT *, {location} AS location FROM VALUES {columns} AS t(column_name, ordinal, data_type)"
    )


def profile_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Return one row per column with its `null_count` and the table's row count, file count, size and location.

    Scans the table once. Files with no rows are excluded from the file count and size.
    """
    df = spark.table(table_name)
    null_counts = [
        f"count_if({quote(column)} IS NULL) AS nulls_{index}"
        for index, column in enumerate(df.columns)
    ]
    by_file = df.groupBy("_metadata.file_path", "_metadata.file_size")
    file_stats = by_file.agg(F.expr("count(1) AS rows"), *map(F.expr, null_counts))
    stack_args = ", ".join(
        f"{entry}, nulls[{index}]" for index, entry in enumerate(_column_entries(df))
    )
    return file_stats.selectExpr(
        f"array({', '.join(f'coalesce(sum(nulls_{index}), 0)' for index in range(len(null_counts)))}) AS nulls",
        "coalesce(sum(rows), 0) AS row_count",
        "count(1) AS file_count",
        "coalesce(sum(file_size), 0) AS size_bytes",
    ).selectExpr(
        f"stack({len(null_counts)}, {stack_args}) AS (column_name, ordinal, data_type, null_count)",
        "row_count",
        "file_count",
        "size_bytes",
        f"{literal(get_table_details(spark, table_name)['Location'])} AS location",
    )


def _column_entries(df: DataFrame) -> list[str]:
    return [
        f"{literal(field.name)}, {ordinal}, {literal(field.dataType.simpleString())}"
        for ordinal, field in enumerate(df.schema, start=1)
    ]
