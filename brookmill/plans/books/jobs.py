"""Jobs that process the book change feed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brookmill.operators import cdc
from brookmill.operators.ordered import as_of_join
from brookmill.plans.datasets import BOOK_CHANGE_COLUMNS, BATCH_NO_COLUMN
from brookmill.schemas import to_struct_type
from brookmill.sources.files import RESCUED_COLUMN
from brookmill.sources.json_lines import JsonLines, get_json_field_name
from brookmill.streaming.changes import CurrentRows
from brookmill.streaming.counted import ScdType1TableWithCounts
from brookmill.streaming.ingest import ingest_files
from brookmill.tables import Table, Warehouse

BOOK_FEED = cdc.ChangeFeed(
    keys=["book_id"],
    sequence=["row_time"],
    delete_when="row_status = 'DELETE'",
    exclude=["row_status", "row_time", BATCH_NO_COLUMN],
)
# Tiebreakers, in priority order, for changes with the same book ID and timestamp.
TIEBREAKER_FIELDS = ("title", "author", "category", "price", "publisher", "edition")


def bronze_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "books_bronze",
        "The change feed of books as it landed, with every field as text",
    )


def ingest_bronze(
    warehouse: Warehouse, source_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append new JSON change files to `books_bronze`, storing every field found as a string column."""
    string_schema = ", ".join(
        f"{name} STRING" for name in to_struct_type(BOOK_CHANGE_COLUMNS).names
    )
    return ingest_files(
        source_dir,
        JsonLines("text", expected=string_schema),
        bronze_table(warehouse),
        interval,
    )


def silver_table(warehouse: Warehouse, feed: cdc.ChangeFeed = BOOK_FEED) -> CurrentRows:
    """Return the streaming SCD Type 1 target that holds the current row for each book."""
    return CurrentRows(warehouse, "books_silver", feed, "The current row of every book")


def apply_change_files(warehouse: Warehouse, source_dir: str) -> CurrentRows:
    """Apply new JSON change files to the silver table, adding a string column for each new field.

    Records without a valid ID or timestamp are written to `books_silver_ignored`.
    """
    changes = warehouse.table(
        "book_changes", "The change feed of books, with every field that it has shown"
    )
    ingest_files(
        source_dir, JsonLines("text", declared=BOOK_CHANGE_COLUMNS), changes
    ).awaitTermination()
    field_to_column = {get_json_field_name(name): name for name in changes.schema.names}
    tiebreakers = [
        field_to_column[field]
        for field in TIEBREAKER_FIELDS
        if field in field_to_column
    ]
    silver = silver_table(
        warehouse,
        replace(
            BOOK_FEED,
            exclude=["row_status", "row_time", RESCUED_COLUMN],
            ties=tiebreakers,
        ),
    )
    silver.start(changes.stream()).awaitTermination()
    return silver


def silver_table_with_author_counts(warehouse: Warehouse) -> ScdType1TableWithCounts:
    """Return a silver target that also updates book counts per author after each delivery and logs the changes."""
    return ScdType1TableWithCounts(
        warehouse,
        "books_silver",
        BOOK_FEED,
        counts_name="books_per_author",
        groups=["author"],
        count_column="books_count",
        delivery=BATCH_NO_COLUMN,
    )


def compute_current_books(changes: DataFrame) -> DataFrame:
    """Compute the current row for each book from `changes`, as the batch equivalent of the silver table."""
    return cdc.build_scd_type1(changes, BOOK_FEED)


def author_counts_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "author_counts_state", "How many current books each author has"
    )


def refresh_author_counts(warehouse: Warehouse, books: DataFrame) -> Table:
    """Recompute the current book count per author. A streaming count would not work because counts can decrease."""
    counts = books.groupBy("author").agg(F.expr("count(1) AS books_count"))
    table = author_counts_table(warehouse)
    table.replace(counts.withColumn("updated_time", F.current_timestamp()))
    return table


def build_price_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 price history of each book. Changes to other fields do not start a new period."""
    history = cdc.build_scd_type2(changes, BOOK_FEED, track=["price"])
    return history.withColumnsRenamed(
        {cdc.SEQUENCE: "valid_from", cdc.END_AT: "valid_to"}
    )


def with_listing_as_of(
    order_lines: DataFrame, changes: DataFrame, time_col: str
) -> DataFrame:
    """Add the book's `listed` flag, `title` and `price` as of `time_col` to each order line."""
    listings = cdc.deduplicate_events(
        cdc.normalize_changes(changes, BOOK_FEED), BOOK_FEED
    ).selectExpr(
        "book_id",
        cdc.SEQUENCE,
        f"NOT {cdc.DELETED} AS listed",
        f"IF({cdc.DELETED}, NULL, title) AS title",
        f"IF({cdc.DELETED}, NULL, price) AS price",
    )
    return as_of_join(
        order_lines, listings, BOOK_FEED.keys, time_col, cdc.SEQUENCE
    ).fillna({"listed": False})
