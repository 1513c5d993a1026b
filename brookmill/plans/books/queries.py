"""Queries that run the book jobs on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brookmill.operators.audits import build_arrival_report
from brookmill.operators.cdc import diff_snapshots
from brookmill.operators.ordered import number_rows
from brookmill.plans.books import jobs
from brookmill.plans.datasets import (
    BATCH_NO_COLUMN,
    read_dataset,
    read_dataset_without_batch_no,
)
from brookmill.tables import scratch_warehouse

# By default, the first of the two refreshes runs after this delivery.
INITIAL_REFRESH_DELIVERY = 5


def author_counts_state(
    spark: SparkSession, data_dir: str, earlier: int = INITIAL_REFRESH_DELIVERY
) -> DataFrame:
    """Return the gold book counts per author, refreshed after delivery `earlier` and again after the last delivery."""
    changes = read_dataset(spark, data_dir, "book_changes")
    warehouse = scratch_warehouse(spark, "books")
    jobs.refresh_author_counts(
        warehouse,
        jobs.compute_current_books(changes.filter(f"{BATCH_NO_COLUMN} <= {earlier}")),
    )
    return jobs.refresh_author_counts(
        warehouse, jobs.compute_current_books(changes)
    ).read()


def books_net_changes(
    spark: SparkSession, data_dir: str, earlier: int = INITIAL_REFRESH_DELIVERY
) -> DataFrame:
    """Return the net changes since the snapshot at delivery `earlier`, with one row per changed book."""
    changes = read_dataset(spark, data_dir, "book_changes")
    old_snapshot = jobs.compute_current_books(
        changes.filter(f"{BATCH_NO_COLUMN} <= {earlier}")
    )
    new_snapshot = jobs.compute_current_books(changes)
    table = scratch_warehouse(spark, "books").table(
        "books_net_changes", "Net changes between two refreshes"
    )
    table.append(diff_snapshots(old_snapshot, new_snapshot, jobs.BOOK_FEED.keys))
    return table.read()


def book_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each book's price history to a table and return its contents."""
    table = scratch_warehouse(spark, "books").table(
        "book_price_history", "The periods of each book's prices"
    )
    table.replace(
        jobs.build_price_history(read_dataset(spark, data_dir, "book_changes"))
    )
    return table.read()


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the in-order and out-of-order book changes in each delivery."""
    return build_arrival_report(
        read_dataset(spark, data_dir, "book_changes"), jobs.BOOK_FEED, BATCH_NO_COLUMN
    )


def books_sorted_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all catalog rows in author order. This sort is not supported on a stream; see `number_rows`."""
    return number_rows(
        read_dataset_without_batch_no(spark, data_dir, "book_catalog"),
        ["author"],
        "sort_position",
    )
