"""Queries that run the order jobs against a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brookmill.operators.deliveries import iter_deliveries
from brookmill.operators.describe import profile_table
from brookmill.operators.layout import cluster
from brookmill.operators.quality import ValidatedTable
from brookmill.plans.customers.jobs import customer_details, refresh_details
from brookmill.plans.datasets import BATCH_NO_COLUMN, read_dataset, stream_dataset
from brookmill.plans.orders import archive, enrichment, quality, streams
from brookmill.plans.orders.shapes import explode_order_lines, format_receipts
from brookmill.session import run_concurrently
from brookmill.sources.sql import file_table_identifier, run_sql
from brookmill.streaming.sinks import append_stream
from brookmill.tables import scratch_warehouse

# The last batch included in a table's initial load, unless the caller overrides it.
INITIAL_LOAD_LAST_BATCH = 9


def order_book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order line item."""
    return explode_order_lines(
        read_dataset(spark, data_dir, "order_feed"), "order_id", "customer_id"
    )


def order_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders in the flat, human-readable format exported to customer service."""
    return format_receipts(read_dataset(spark, data_dir, "order_feed"))


def orders_per_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and missing ids per batch by querying the files directly in SQL, with the path as a parameter."""
    statement = f"""
        SELECT {BATCH_NO_COLUMN}, count(*) AS order_rows, count(*) - count(order_id) AS without_id
        FROM IDENTIFIER(:orders) GROUP BY ALL
    """
    return run_sql(
        spark,
        statement,
        {"orders": file_table_identifier("parquet", f"{data_dir}/order_feed.parquet")},
    )


def orders_enriched_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all orders with customer details using a stream-static join, assuming the lookup does not change."""
    table = scratch_warehouse(spark, "orders").table("orders_enriched")
    orders = stream_dataset(spark, data_dir, "order_feed")
    profiles = read_dataset(spark, data_dir, "customer_profiles")
    enriched = enrichment.enrich_orders(
        orders,
        customer_details(profiles),
        like=read_dataset(spark, data_dir, "order_feed"),
    )
    append_stream(enriched, table).awaitTermination()
    return table.read()


def orders_cleaned_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders from bronze to silver, adding customer details and dropping orders without an id."""
    warehouse = scratch_warehouse(spark, "orders")
    bronze = enrichment.raw_table(warehouse)
    silver = enrichment.cleaned_table(warehouse)
    details, _ = run_concurrently(
        spark,
        lambda: refresh_details(
            warehouse, read_dataset(spark, data_dir, "customer_profiles")
        ),
        lambda: append_stream(
            stream_dataset(spark, data_dir, "order_feed").drop(BATCH_NO_COLUMN), bronze
        ).awaitTermination(),
    )
    enrichment.stream_cleaned_orders(
        bronze.stream(), details.read, silver
    ).awaitTermination()
    return silver.table.read()


def orders_expect_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enriched orders that pass and fail each rule. Only orders without an id are dropped."""
    rules = [
        quality.VALID_ORDER_NUMBER,
        quality.POSITIVE_QUANTITY,
        quality.HAS_BOOKS,
        quality.KNOWN_COUNTRY,
    ]
    warehouse = scratch_warehouse(spark, "orders")
    silver = enrichment.cleaned_table(warehouse, rules)
    details = refresh_details(
        warehouse, read_dataset(spark, data_dir, "customer_profiles")
    )
    enrichment.stream_cleaned_orders(
        stream_dataset(spark, data_dir, "order_feed"), details.read, silver
    ).awaitTermination()
    return silver.totals()


def orders_expect_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined orders with the rules they violate."""
    warehouse = scratch_warehouse(spark, "orders")
    target = warehouse.table("orders_clean")
    quarantine = warehouse.table("orders_quarantine")
    rules = [quality.VALID_ORDER_NUMBER, quality.POSITIVE_QUANTITY, quality.HAS_BOOKS]
    quality.quarantine_invalid_orders(
        read_dataset(spark, data_dir, "order_feed"), rules, target, quarantine
    )
    return quarantine.read().drop("books")


def orders_expect_fail_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's status when any order without an id fails the update."""
    target = ValidatedTable(
        scratch_warehouse(spark, "orders").table("orders"),
        [quality.REQUIRED_ORDER_NUMBER],
    )
    return quality.append_until_failure(
        read_dataset(spark, data_dir, "order_feed"), target
    )


def order_totals_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose quantity or total does not match their line items."""
    return quality.find_mismatched_totals(read_dataset(spark, data_dir, "order_feed"))


def orders_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and revenue per event-time hour, computed by a streaming aggregation."""
    table = streams.hourly_table(scratch_warehouse(spark, "orders"))
    streams.stream_hourly_totals(
        stream_dataset(spark, data_dir, "order_feed"), table
    ).awaitTermination()
    return table.read()


def customer_totals_stream(
    spark: SparkSession, data_dir: str, built_from: int = INITIAL_LOAD_LAST_BATCH
) -> DataFrame:
    """Build running totals per customer from batches up to `built_from`, then update them with the remaining batches."""
    warehouse = scratch_warehouse(spark, "orders")
    orders = read_dataset(spark, data_dir, "order_feed")
    bronze = enrichment.raw_table(warehouse)
    table = streams.customer_totals_table(warehouse)
    for comparison in ("<=", ">"):
        bronze.append(
            orders.filter(f"{BATCH_NO_COLUMN} {comparison} {built_from}").drop("books")
        )
        streams.stream_customer_totals(bronze.stream(), table).awaitTermination()
    return table.read()


def last_purchase_composite_cdc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest purchase of each book, using CDC with two key and two sequence columns."""
    target = streams.last_purchase_table(scratch_warehouse(spark, "orders"))
    target.start(
        streams.extract_purchase_changes(stream_dataset(spark, data_dir, "order_feed"))
    ).awaitTermination()
    return target.read()


def orders_partitioned_upsert(
    spark: SparkSession, data_dir: str, built_from: int = INITIAL_LOAD_LAST_BATCH
) -> DataFrame:
    """Build the monthly table from batches up to `built_from`, then upsert the remaining batches."""
    orders = read_dataset(spark, data_dir, "order_feed").drop("books")
    table = archive.monthly_table(scratch_warehouse(spark, "orders"))
    archive.upsert_by_month(table, orders.filter(f"{BATCH_NO_COLUMN} <= {built_from}"))
    archive.upsert_by_month(table, orders.filter(f"{BATCH_NO_COLUMN} > {built_from}"))
    return table.read().drop(BATCH_NO_COLUMN)


def orders_monthly_optimize(
    spark: SparkSession, data_dir: str, built_from: int = INITIAL_LOAD_LAST_BATCH
) -> DataFrame:
    """Cluster after batch `built_from` and again after the last batch, and return the second run's monthly report."""
    orders = archive.with_month(read_dataset(spark, data_dir, "order_feed"))
    table = archive.monthly_table(scratch_warehouse(spark, "orders")).create(
        orders.drop(BATCH_NO_COLUMN).schema
    )

    def insert_batches(condition: str) -> None:
        for _, batch_df in iter_deliveries(orders.filter(condition), BATCH_NO_COLUMN):
            table.insert(batch_df.drop(BATCH_NO_COLUMN))

    insert_batches(f"{BATCH_NO_COLUMN} <= {built_from}")
    cluster(table, ["customer_id"])
    insert_batches(f"{BATCH_NO_COLUMN} > {built_from}")
    return archive.cluster_months_with_report(table, ["customer_id"])


def orders_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the order feed as a table and return its columns, null counts, size and location."""
    table = scratch_warehouse(spark, "orders").table("orders")
    table.create_as(read_dataset(spark, data_dir, "order_feed"))
    return profile_table(spark, table.full_name)
