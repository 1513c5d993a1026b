"""Ingest raw order files and enrich the orders with customer details."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from brookmill.functions.times import epoch_to_timestamp
from brookmill.operators.quality import ValidatedTable, Rule
from brookmill.plans.customers.jobs import get_latest_countries
from brookmill.plans.datasets import ORDER_COLUMNS
from brookmill.plans.orders.quality import VALID_ORDER_NUMBER
from brookmill.skew import is_broadcastable, lookup_join, many_to_many_left_join
from brookmill.sources.files import Readable
from brookmill.sources.json_lines import JsonLines
from brookmill.streaming.ingest import Pace, ingest_files
from brookmill.streaming.rebuild import append_rebuildable
from brookmill.streaming.sinks import append_validated_stream
from brookmill.tables import Table, Warehouse

ORDER_FILE_FORMAT = JsonLines(expected=ORDER_COLUMNS)

# Returns the current snapshot of a customer lookup table on each call.
Lookup = Callable[[], DataFrame]


def raw_table(warehouse: Warehouse) -> Table:
    return warehouse.table("orders_raw", "Book orders exactly as they were delivered")


def ingest_raw(
    warehouse: Warehouse,
    source_dir: str,
    file_format: Readable = ORDER_FILE_FORMAT,
    interval: str | None = None,
    *,
    rate_limit: Pace = Pace(),
) -> StreamingQuery:
    """Append new order files to `orders_raw`, with inferred types and each row's source file and micro-batch.

    New fields become columns, and records that do not fit the types keep their raw text, so no data is lost.
    """
    return ingest_files(
        source_dir,
        file_format,
        raw_table(warehouse),
        interval,
        pace=rate_limit,
        with_origin=True,
    )


def enrich_orders(
    orders: DataFrame, details: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Left join orders to `customer_details` and convert their epoch seconds to timestamps.

    An order appears once per matching profile row, or once with nulls if unmatched. If `orders` is a stream, `like`
    supplies representative static orders for detecting skewed customer keys.
    """
    projected = orders.selectExpr(
        "order_id", "quantity", "customer_id", "order_timestamp", "books"
    )
    timestamped = projected.withColumn(
        "order_timestamp", epoch_to_timestamp("order_timestamp")
    )
    return many_to_many_left_join(
        timestamped, details, ["customer_id"], like=like
    ).selectExpr(
        "order_id",
        "quantity",
        "customer_id",
        "f_name",
        "l_name",
        "order_timestamp",
        "books",
        "country",
    )


def cleaned_table(
    warehouse: Warehouse, rules: Sequence[Rule] = (VALID_ORDER_NUMBER,)
) -> ValidatedTable:
    """Return the silver orders table. Its rules run after enrichment, so they can reference customer columns."""
    return ValidatedTable(
        warehouse.table(
            "orders_cleaned", "Orders that have an id, with customer details"
        ),
        rules,
    )


def stream_cleaned_orders(
    orders: DataFrame,
    read_details: Lookup,
    target: ValidatedTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Enrich a stream of orders with stored customer details and append it to `target`, applying the target's rules."""

    def enrich_batch(df: DataFrame) -> DataFrame:
        lookup = read_details()
        if not df.isStreaming and not is_broadcastable(lookup):
            # A small micro-batch's ids are broadcast instead, so only the matching customers are shuffled.
            lookup = lookup.join(
                df.select("customer_id").distinct(), "customer_id", "left_semi"
            )
        return enrich_orders(df, lookup)

    return append_validated_stream(orders, enrich_batch, target, interval)


def with_country(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add `country` from the customer's latest profile. Unlike `enrich_orders`, this never duplicates an order."""
    return lookup_join(orders, get_latest_countries(profiles), ["customer_id"])


def stream_orders_with_country(
    orders: DataFrame,
    read_profiles: Lookup,
    table: Table,
    interval: str | None = None,
    *,
    full_refresh: bool = False,
) -> StreamingQuery:
    """Append a stream of orders with their country. A full refresh reprocesses all orders against current profiles."""
    orders_with_id = orders.filter(VALID_ORDER_NUMBER.condition)
    return append_rebuildable(
        orders_with_id,
        lambda df: with_country(df, read_profiles()),
        table,
        interval,
        full_refresh=full_refresh,
    )


def find_country_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows of `before` whose country changed in a full refresh. `after` has one country per customer."""
    new_countries = after.selectExpr("customer_id", "country AS new_country").distinct()
    old_orders = before.selectExpr("order_id", "customer_id", "country AS old_country")
    return lookup_join(old_orders, new_countries, ["customer_id"]).filter(
        "NOT old_country <=> new_country"
    )
