"""Data quality rules for orders and the jobs that enforce them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from brookmill.operators.deliveries import iter_deliveries
from brookmill.operators.quality import (
    ValidatedTable,
    Rule,
    RuleViolationError,
    split_by_rules,
)
from brookmill.plans.datasets import BATCH_NO_COLUMN
from brookmill.session import run_concurrently, create_small_df
from brookmill.tables import Table

VALID_ORDER_NUMBER = Rule("valid_order_number", "order_id IS NOT NULL", "drop")
REQUIRED_ORDER_NUMBER = replace(VALID_ORDER_NUMBER, action="fail")
POSITIVE_QUANTITY = Rule("positive_quantity", "quantity > 0")
HAS_BOOKS = Rule("has_books", "size(books) > 0")
KNOWN_COUNTRY = Rule("known_country", "country IS NOT NULL")

# Monetary totals within half a cent of each other are treated as equal.
TOTAL_TOLERANCE = 0.005

_UPDATE_REPORT_COLUMNS = (
    f"{BATCH_NO_COLUMN} INT, status STRING, violations BIGINT, table_rows BIGINT"
)


def quarantine_invalid_orders(
    orders: DataFrame, rules: Sequence[Rule], target: Table, quarantine: Table
) -> None:
    """Append orders that pass all rules to `target`, and the rest to `quarantine` with all columns and failed rules."""
    valid_df, invalid_df = split_by_rules(orders, rules)
    run_concurrently(
        orders.sparkSession,
        lambda: target.append(valid_df),
        lambda: quarantine.append(invalid_df),
    )


def append_until_failure(orders: DataFrame, target: ValidatedTable) -> DataFrame:
    """Append batches in order until one violates a `fail` rule, and return one report row per batch.

    The `status` is `committed`, `failed` or `blocked`. Batches after a failure are blocked to preserve ordering.
    """
    target.table.create(orders.schema)
    report, failed = [], False
    for batch_no, batch_df in iter_deliveries(orders, BATCH_NO_COLUMN):
        status, violations = "blocked", None
        if not failed:
            try:
                target.append(batch_df)
                status, violations = "committed", 0
            except RuleViolationError as error:
                status, violations, failed = (
                    "failed",
                    sum(error.violations.values()),
                    True,
                )
        table_rows = target.table.row_count
        report.append(
            {
                BATCH_NO_COLUMN: batch_no,
                "status": status,
                "violations": violations,
                "table_rows": table_rows,
            }
        )
    return create_small_df(orders.sparkSession, report, _UPDATE_REPORT_COLUMNS)


def find_mismatched_totals(orders: DataFrame) -> DataFrame:
    """Return orders whose quantity or total differs from the sum over `books`. Per-row sums avoid a shuffle."""
    return (
        orders.selectExpr(
            "order_id",
            "quantity",
            "total",
            "nvl(aggregate(books.quantity, 0L, (sum, copies) -> sum + nvl(copies, 0)), 0) AS books_quantity",
            "nvl(aggregate(books.subtotal, 0D, (sum, amount) -> sum + nvl(amount, 0)), 0) AS books_total",
        )
        .selectExpr(
            "*",
            "quantity <=> books_quantity AS quantity_ok",
            f"nvl(abs(total - books_total) <= {TOTAL_TOLERANCE}D, false) AS total_ok",
        )
        .filter("NOT (quantity_ok AND total_ok)")
    )
