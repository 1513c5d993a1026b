"""Parquet catalog tables with atomic appends and overwrites.

A job stages data in a new folder, commits an entry to the table's history and then atomically publishes it to readers.
Live files are never overwritten, so a failed job leaves the table unchanged.
"""

from brookmill.tables.base import StoredTable, TableError
from brookmill.tables.history import Version
from brookmill.tables.keyed import KeyedTable
from brookmill.tables.log import LogTable
from brookmill.tables.partitioned import PartitionedTable
from brookmill.tables.plain import Table
from brookmill.tables.warehouse import Warehouse, scratch_warehouse

__all__ = [
    "KeyedTable",
    "LogTable",
    "PartitionedTable",
    "StoredTable",
    "Table",
    "TableError",
    "Version",
    "Warehouse",
    "scratch_warehouse",
]
