"""Typed customers, books and orders tables. Primary keys are not enforced; the primary key audit checks them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from brookmill.plans.books.catalog import books_table
from brookmill.plans.datasets import CUSTOMER_COLUMNS
from brookmill.plans.orders.shapes import with_order_time
from brookmill.session import run_concurrently
from brookmill.tables import Warehouse

_ORDER_COLUMNS = "order_id BIGINT, order_time TIMESTAMP, customer_id BIGINT, quantity BIGINT, total DOUBLE, books ARRAY<BIGINT>"


class BaseTables:
    """The customers, books and orders tables, created if they do not exist."""

    def __init__(self, warehouse: Warehouse):
        self.customers = warehouse.table("customers").create(CUSTOMER_COLUMNS)
        self.books = books_table(warehouse)
        self.orders = warehouse.table(
            "orders", "Orders with the ids of their books"
        ).create(_ORDER_COLUMNS)

    def fill(
        self, profiles: DataFrame, catalog: DataFrame, order_feed: DataFrame
    ) -> None:
        """Append the records to their tables by column name, deriving each order's timestamp and array of book IDs."""
        orders = with_order_time(order_feed).selectExpr(
            "order_id",
            "customer_id",
            "books.book_id AS books",
            "quantity",
            "total",
            "order_time",
        )
        run_concurrently(
            orders.sparkSession,
            lambda: self.customers.insert(profiles, by_name=True),
            lambda: self.books.insert(catalog, by_name=True),
            lambda: self.orders.insert(orders, by_name=True),
        )
