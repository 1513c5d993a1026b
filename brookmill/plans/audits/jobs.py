"""Referential integrity checks between orders and their lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.operators import cdc
from brookmill.plans.books.jobs import BOOK_FEED
from brookmill.plans.datasets import BATCH_NO_COLUMN
from brookmill.plans.orders.shapes import explode_book_ids


def find_orphaned_references(
    orders: DataFrame, profiles: DataFrame, book_changes: DataFrame
) -> DataFrame:
    """Return each `missing_id` with its `problem`, reference count (`uses`) and the `first_batch` that referenced it.

    `problem` is `unknown_customer`, `unknown_book` or `deleted_book`. References are aggregated first, so the joins
    process only one row per ID.
    """
    missing_customers = (
        _count_references(orders, "customer_id")
        .join(profiles.select("customer_id").distinct(), "customer_id", "left_anti")
        .selectExpr(
            "'unknown_customer' AS problem",
            "customer_id AS missing_id",
            "uses",
            "first_batch",
        )
    )
    is_deleted_expr = f"max(IF({cdc.DELETED}, {cdc.SEQUENCE}, NULL)) <=> max({cdc.SEQUENCE}) AS is_gone"
    book_states = (
        cdc.normalize_changes(book_changes, BOOK_FEED)
        .groupBy("book_id")
        .agg(F.expr(is_deleted_expr))
    )
    missing_books = (
        _count_references(explode_book_ids(orders, BATCH_NO_COLUMN), "book_id")
        .join(book_states, "book_id", "left")
        .filter("nvl(is_gone, true)")
        .selectExpr(
            "IF(is_gone, 'deleted_book', 'unknown_book')",
            "book_id",
            "uses",
            "first_batch",
        )
    )
    return missing_customers.union(missing_books)


def _count_references(df: DataFrame, key: str) -> DataFrame:
    non_null_df = df.filter(f"{key} IS NOT NULL")
    return non_null_df.groupBy(key).agg(
        F.expr("count(1) AS uses"), F.expr(f"min({BATCH_NO_COLUMN}) AS first_batch")
    )
