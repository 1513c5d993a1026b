"""The medallion pipeline. Layers exchange data only through persisted tables, so each can resume independently.

orders/     -> orders_raw ---+
                             +-> orders_cleaned --+
customers/  -> customers ----+                    +-> books_sales (view)
books/      -> books_bronze ---> books_silver ----+
                                      +-------------> author_counts_state
"""

from __future__ import annotations

import time
from datetime import timedelta
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from brookmill.operators.expiry import DEFAULT_RETENTION, ExpiryResult, expire
from brookmill.operators.layout import compact
from brookmill.plans.books import jobs as books
from brookmill.plans.customers import jobs as customers
from brookmill.plans.datasets import BOOK_CHANGE_COLUMNS, ORDER_COLUMNS
from brookmill.plans.orders import enrichment as orders
from brookmill.schemas import conform_to_schema
from brookmill.session import run_concurrently
from brookmill.sources.files import WHOLE_FILES, stream_files
from brookmill.sources.json_lines import read_fields
from brookmill.storage import Storage
from brookmill.streaming.increments import for_each_micro_batch
from brookmill.streaming.monitor import catch_up
from brookmill.tables import Warehouse

ORDERS_FOLDER = "orders"
CUSTOMERS_FOLDER = "customers"
BOOKS_FOLDER = "books"

_POLL_SECONDS = 0.2


def books_sales_sql(orders_table: str, books_table: str) -> str:
    """Return the SQL for the `books_sales` view: a title and quantity for each ordered book.

    The quantity is the order total, repeated for each book in the order, so summing it does not give copies sold.
    A view cannot detect hot keys in advance, so it relies on adaptive query execution to handle best-seller skew.
    """
    return f"""
        SELECT listed.title, sold.quantity
        FROM (SELECT quantity, explode(books.book_id) AS book_id FROM {orders_table}) AS sold
        JOIN {books_table} AS listed USING (book_id)
    """


def create_books_sales_view(warehouse: Warehouse) -> None:
    """Create the `books_sales` view in this session if both underlying silver tables exist."""
    tables = [warehouse.qualify(name) for name in ("orders_cleaned", "books_silver")]
    if all(map(warehouse.spark.catalog.tableExists, tables)):
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {warehouse.qualify('books_sales')} "
            f"COMMENT 'The title and order quantity of every ordered book' AS {books_sales_sql(*tables)}"
        )


class RunningPipeline:
    """The streaming queries of a continuous run, in dependency order. Exiting a `with` block stops them all."""

    def __init__(self, streams: list[StreamingQuery]):
        self.streams = streams

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def catch_up(self) -> None:
        """Block until every layer has processed all currently available files."""
        for stream in self.streams:
            catch_up(stream)

    def await_termination(self, timeout_seconds: float) -> bool:
        """Wait for any stream to terminate, raising its error if it failed. Return False on timeout, else True."""
        deadline = time.monotonic() + timeout_seconds
        while time.monotonic() < deadline:
            if any(stream.awaitTermination(_POLL_SECONDS) for stream in self.streams):
                return True
        return False

    def stop(self) -> None:
        for stream in self.streams:
            stream.stop()


class BookstorePipeline:
    """Builds all bronze, silver and gold datasets from JSON files in three directories under `landing_root`."""

    def __init__(self, warehouse: Warehouse, landing_root: str):
        self.warehouse = warehouse
        self.landing_root = landing_root.rstrip("/")
        self.orders_raw = orders.raw_table(warehouse)
        self.customers = customers.lookup_table(warehouse)
        self.customer_details = customers.details_table(warehouse)
        self.books_bronze = books.bronze_table(warehouse)
        self.orders_cleaned = orders.cleaned_table(warehouse)
        self.books_silver = books.silver_table(warehouse)
        self.author_counts = books.author_counts_table(warehouse)

    def refresh(self) -> None:
        """Process the files added since the last run through every layer, then return."""
        spark = self.warehouse.spark

        def refresh_orders() -> None:
            run_concurrently(
                spark,
                self._refresh_customers,
                lambda: self._ingest_orders().awaitTermination(),
            )
            self._clean_orders().awaitTermination()

        def refresh_books() -> None:
            self._ingest_books().awaitTermination()
            self._apply_book_changes().awaitTermination()

        run_concurrently(spark, refresh_orders, refresh_books)
        self._define_gold()

    def start(self, interval: str = "1 second") -> RunningPipeline:
        """Update every layer continuously until stopped. `start` and `refresh` resume from each other's checkpoints."""
        customer_watcher = self._watch_customers(interval)
        pipeline = RunningPipeline([customer_watcher])
        try:
            for start_stream in (
                self._ingest_orders,
                self._ingest_books,
                self._apply_book_changes,
            ):
                pipeline.streams.append(start_stream(interval))
            # Each order is enriched only once, so the lookup must be fully loaded before enrichment starts.
            catch_up(customer_watcher)
            if not self.customer_details.exists:
                self._refresh_customers()
            pipeline.streams.append(self._clean_orders(interval))
            self._define_gold()
        except BaseException:
            pipeline.stop()
            raise
        return pipeline

    def run_upkeep(
        self, retention: timedelta = DEFAULT_RETENTION
    ) -> list[ExpiryResult]:
        """Compact the small files left by micro-batches and expire old versions. Safe while streams are running."""
        append_tables = [
            self.orders_cleaned.table,
            self.books_silver.state,
            self.books_silver.ignored,
        ]
        for table in append_tables:
            compact(table)
        overwrite_tables = [self.customers, self.customer_details, self.author_counts]
        return [expire(table, retention) for table in append_tables + overwrite_tables]

    def books_sales(self) -> DataFrame:
        return self.warehouse.spark.table(self.warehouse.qualify("books_sales"))

    def gold_outputs(self) -> DataFrame:
        """Return the union of both gold outputs as `dataset`, `label` and `amount`."""
        authors = self.author_counts.read().selectExpr(
            "'author_counts_state'", "author", "books_count"
        )
        sales = self.books_sales().selectExpr("'books_sales'", "title", "quantity")
        return authors.union(sales).toDF("dataset", "label", "amount")

    def row_counts(self) -> DataFrame:
        """Return the `row_count` of each `dataset`."""
        datasets = {
            "orders_raw": self.orders_raw.read(),
            "customers": self.customers.read(),
            "books_bronze": self.books_bronze.read(),
            "orders_cleaned": self.orders_cleaned.table.read(),
            "books_silver": self.books_silver.read(),
            "author_counts_state": self.author_counts.read(),
            "books_sales": self.books_sales(),
        }
        counts = [
            df.selectExpr(f"'{name}' AS dataset", "count(1) AS row_count")
            for name, df in datasets.items()
        ]
        return reduce(DataFrame.union, counts)

    def _ingest_orders(self, interval: str | None = None) -> StreamingQuery:
        return orders.ingest_raw(
            self.warehouse, f"{self.landing_root}/{ORDERS_FOLDER}", interval=interval
        )

    def _ingest_books(self, interval: str | None = None) -> StreamingQuery:
        return books.ingest_bronze(
            self.warehouse, f"{self.landing_root}/{BOOKS_FOLDER}", interval
        )

    def _refresh_customers(self) -> None:
        """Rebuild the customer lookup and details tables.

        The source directory may be missing only on the first refresh. After that, a missing directory raises an
        error instead of producing an empty lookup.
        """
        source_dir = f"{self.landing_root}/{CUSTOMERS_FOLDER}"
        if not self.customers.exists:
            Storage(self.warehouse.spark, source_dir).make_folder(source_dir)
        customers.refresh_details(
            self.warehouse, customers.refresh_lookup(self.warehouse, source_dir).read()
        )

    def _watch_customers(self, interval: str) -> StreamingQuery:
        """Recompute the lookup whenever a profile file arrives. The stream itself reads only file paths."""
        new_files = stream_files(
            self.warehouse.spark, f"{self.landing_root}/{CUSTOMERS_FOLDER}", WHOLE_FILES
        )
        return for_each_micro_batch(
            new_files.select("path"),
            self.customers,
            lambda _: self._refresh_customers(),
            interval,
        )

    def _clean_orders(self, interval: str | None = None) -> StreamingQuery:
        typed_orders = read_fields(self.orders_raw.stream(), ORDER_COLUMNS)
        return orders.stream_cleaned_orders(
            typed_orders, self.customer_details.read, self.orders_cleaned, interval
        )

    def _apply_book_changes(self, interval: str | None = None) -> StreamingQuery:
        typed_changes = conform_to_schema(
            self.books_bronze.stream(), BOOK_CHANGE_COLUMNS
        )
        return self.books_silver.start(
            typed_changes, interval, then=self._refresh_author_counts
        )

    def _refresh_author_counts(self) -> None:
        with self.author_counts.writing():
            books.refresh_author_counts(self.warehouse, self.books_silver.read())

    def _define_gold(self) -> None:
        """Ensure that both gold outputs exist, even if no files have arrived yet."""
        if not self.author_counts.exists:
            self._refresh_author_counts()
        create_books_sales_view(self.warehouse)
