"""Tables updated incrementally from a stream of orders. No watermark limits how late data can arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brookmill.functions.times import utc_hour
from brookmill.operators.cdc import ChangeFeed
from brookmill.plans.datasets import BATCH_NO_COLUMN
from brookmill.plans.orders.shapes import (
    explode_order_lines,
    filter_valid_orders,
    with_order_time,
)
from brookmill.streaming.changes import CurrentRows
from brookmill.streaming.sinks import upsert_aggregate
from brookmill.streaming.upserts import append_deduplicated, route_late_rows
from brookmill.tables import KeyedTable, Table, Warehouse

ALLOWED_LATENESS = timedelta(weeks=1)

PURCHASE_FEED = ChangeFeed(
    keys=["customer_id", "book_id"], sequence=["order_timestamp", "order_id"]
)


def _order_aggregates() -> list[Column]:
    return [
        F.expr("count(1) AS order_rows"),
        F.expr("sum(quantity) AS copies"),
        F.expr("sum(total) AS revenue"),
    ]


def hourly_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table(
        "orders_hourly", ["hour_start"], "Orders and takings per UTC hour of order time"
    )


def stream_hourly_totals(
    orders: DataFrame, table: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Aggregate order counts and revenue per event-time hour. A late order updates the hour it was placed in."""
    by_hour = (
        filter_valid_orders(orders)
        .withColumn("hour_start", utc_hour("order_time"))
        .groupBy("hour_start")
    )
    return upsert_aggregate(by_hour.agg(*_order_aggregates()), table, interval)


def customer_totals_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table(
        "customer_totals", ["customer_id"], "Running order totals per customer"
    )


def stream_customer_totals(
    orders: DataFrame, table: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Aggregate orders per customer, upserting only the customers present in each micro-batch."""
    orders_with_ids = with_order_time(orders).filter(
        "order_id IS NOT NULL AND customer_id IS NOT NULL"
    )
    time_bounds = [
        F.expr("min(order_time) AS first_order"),
        F.expr("max(order_time) AS last_order"),
    ]
    return upsert_aggregate(
        orders_with_ids.groupBy("customer_id").agg(*_order_aggregates(), *time_bounds),
        table,
        interval,
    )


def stream_deduplicated_orders(
    orders: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Append the first record received for each order, ignoring later duplicates and amendments."""
    sort_columns = [
        BATCH_NO_COLUMN,
        "order_timestamp",
        "customer_id",
        "quantity",
        "total",
    ]
    return append_deduplicated(orders, table, ["order_id"], sort_columns, interval)


def route_late_orders(
    orders: DataFrame, on_time: Table, late: Table, interval: str | None = None
) -> StreamingQuery:
    """Route orders over a week behind the max event time of earlier batches to `late`, and the rest to `on_time`."""
    timestamped = with_order_time(orders)
    return route_late_rows(
        timestamped,
        "order_time",
        ALLOWED_LATENESS,
        on_time,
        late,
        interval,
        delivery=BATCH_NO_COLUMN,
    )


def last_purchase_table(warehouse: Warehouse) -> CurrentRows:
    return CurrentRows(
        warehouse,
        "last_purchases",
        PURCHASE_FEED,
        "Each customer's latest purchase of each book",
    )


def extract_purchase_changes(orders: DataFrame) -> DataFrame:
    """Convert each line item to a change record for `last_purchase_table`."""
    lines = explode_order_lines(orders, "customer_id", "order_timestamp", "order_id")
    return lines.select(
        *PURCHASE_FEED.keys, *PURCHASE_FEED.sequence, "quantity", "subtotal"
    )
