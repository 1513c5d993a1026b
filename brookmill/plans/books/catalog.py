"""Streaming queries on the append-only books table, written in SQL over temporary views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from brookmill.plans.datasets import BOOK_COLUMNS, BATCH_NO_COLUMN
from brookmill.streaming.progress import LoggedGroupCounter
from brookmill.streaming.sinks import append_stream, overwrite_with_aggregate
from brookmill.tables import Table, Warehouse

REFRESH_INTERVAL = "4 seconds"


def books_table(warehouse: Warehouse) -> Table:
    return warehouse.table("books", "Every book as first listed").create(BOOK_COLUMNS)


def author_totals_table(warehouse: Warehouse) -> Table:
    return warehouse.table("author_counts", "How many books each author has had listed")


def count_books_per_author(
    warehouse: Warehouse, books: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain `author_counts` from a stream of books. The trigger interval can be changed or omitted on restart."""
    view_name = _register_temp_view(warehouse, books)
    totals = warehouse.spark.sql(
        f"SELECT author, count(book_id) AS total_books FROM {view_name} GROUP BY ALL"
    )
    return overwrite_with_aggregate(totals, author_totals_table(warehouse), interval)


def copy_books(
    source: Table, target: Table, interval: str | None = None
) -> StreamingQuery:
    """Append the existing rows of `source`, and any later inserts, to `target`."""
    view_name = _register_temp_view(source.warehouse, source.stream())
    return append_stream(source.spark.table(view_name), target, interval)


def build_logged_author_count(warehouse: Warehouse) -> LoggedGroupCounter:
    """Build a running count per author that logs each micro-batch's input and the number of authors tracked."""
    return LoggedGroupCounter(warehouse, "rows_per_author", ["author"], BATCH_NO_COLUMN)


def read_progress(counter: LoggedGroupCounter) -> DataFrame:
    """Read the progress log of a counter from `build_logged_author_count`, with one row per delivery."""
    return counter.log.read().withColumnsRenamed(
        {"delivery": BATCH_NO_COLUMN, "groups_tracked": "authors_tracked"}
    )


def _register_temp_view(warehouse: Warehouse, books: DataFrame) -> str:
    """Register `books` as a temporary view and return its name.

    Temporary views are session-scoped and cannot be qualified, so the name is prefixed with the database.
    """
    view_name = f"{warehouse.database}_arriving_books"
    books.createOrReplaceTempView(view_name)
    return view_name
