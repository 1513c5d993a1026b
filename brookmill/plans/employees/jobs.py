"""Load and maintenance jobs for the employees table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from brookmill.operators.deliveries import iter_deliveries
from brookmill.operators.describe import describe_columns
from brookmill.operators.expiry import DEFAULT_RETENTION, ExpiryResult, expire
from brookmill.operators.layout import cluster
from brookmill.plans.datasets import BATCH_NO_COLUMN, EMPLOYEE_COLUMNS
from brookmill.tables import StoredTable, Table, Warehouse


@dataclass(frozen=True)
class MaintenanceReport:
    """A table's columns, location, write history and file expiry result after a maintenance run."""

    columns: DataFrame
    history: DataFrame
    expiry: ExpiryResult


def employee_table(warehouse: Warehouse) -> Table:
    return warehouse.table("employees", "Staff with their monthly salary").create(
        EMPLOYEE_COLUMNS
    )


def insert_batches(table: Table, employees: DataFrame) -> None:
    """Insert each batch separately, matching columns by position."""
    for _, batch in iter_deliveries(employees, BATCH_NO_COLUMN):
        table.insert(batch.drop(BATCH_NO_COLUMN))


def run_upkeep(
    table: StoredTable,
    cluster_by: Sequence[str],
    retention: timedelta = DEFAULT_RETENTION,
) -> MaintenanceReport:
    """Compact and cluster the table in one write, expire old files, and return a maintenance report."""
    cluster(table, cluster_by)
    expiry = expire(table, retention)
    return MaintenanceReport(
        describe_columns(table.spark, table.full_name), table.history(), expiry
    )
