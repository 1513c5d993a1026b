"""Shared transformations of the order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from brookmill.functions.times import format_epoch, epoch_to_timestamp


def with_order_time(orders: DataFrame) -> DataFrame:
    """Add `order_time`, which is null where the feed's epoch seconds are missing or out of range."""
    return orders.withColumn("order_time", epoch_to_timestamp("order_timestamp"))


def filter_valid_orders(orders: DataFrame) -> DataFrame:
    """Return the rows used in reports: those with an id and an `order_time`, including duplicates."""
    return with_order_time(orders).filter(
        "order_id IS NOT NULL AND order_time IS NOT NULL"
    )


def explode_order_lines(orders: DataFrame, *order_columns: str) -> DataFrame:
    """Explode `books` into one row per line item, with `order_columns`, a 1-based `line_no` and the item's fields."""
    return orders.selectExpr(
        *order_columns, "posexplode(books) AS (position, book)"
    ).selectExpr(
        *order_columns,
        "position + 1 AS line_no",
        "book.book_id",
        "book.quantity",
        "book.subtotal",
    )


def explode_book_ids(orders: DataFrame, *order_columns: str) -> DataFrame:
    """Return `order_columns` and `book_id` per line item, skipping null book ids. No other field of `books` is read."""
    return orders.selectExpr(
        *order_columns, "explode(books.book_id) AS book_id"
    ).filter("book_id IS NOT NULL")


def explode_book_quantities(orders: DataFrame, *order_columns: str) -> DataFrame:
    """Like `explode_book_ids`, but also include each line item's `quantity`."""
    inline_expr = (
        "inline(arrays_zip(books.book_id, books.quantity)) AS (book_id, quantity)"
    )
    return orders.selectExpr(*order_columns, inline_expr).filter("book_id IS NOT NULL")


def format_receipts(orders: DataFrame) -> DataFrame:
    """Return each order's time formatted in the session time zone, its first book, and its `counts` as a JSON map."""
    return orders.withColumn("ordered_at", format_epoch("order_timestamp")).selectExpr(
        "order_id",
        "ordered_at",
        "get(split(ordered_at, ' '), 0) AS ordered_on",
        "get(books, 0).book_id AS first_book_id",
        "to_json(map('lines', array_size(books), 'copies', quantity)) AS counts",
    )
