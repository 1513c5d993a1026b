"""A catalog database and the root directory that stores its tables and streaming checkpoints."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import Any, Self, TypeVar

from pyspark.sql import SparkSession

from brookmill.session import get_shared_folder, tune_for_streams, unique_name
from brookmill.sqltext import literal, quote
from brookmill.storage import NumberedRecords, Storage
from brookmill.tables.base import StoredTable, TableError
from brookmill.tables.keyed import KeyedTable
from brookmill.tables.log import LOGS_FOLDER, LogTable
from brookmill.tables.partitioned import PartitionedTable
from brookmill.tables.plain import Table

Clock = Callable[[], datetime]
AnyTable = TypeVar("AnyTable", bound=StoredTable)

_TABLE_CLASSES = {cls.__name__: cls for cls in (Table, PartitionedTable, KeyedTable)}


def system_clock() -> datetime:
    return datetime.now(UTC)


class Warehouse:
    """Manages the tables under `root`. All persistent state is stored there, so no metastore is needed.

    Requesting a table opens it if it exists. Otherwise it is created by `create` or on first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = "brookmill",
        clock: Clock = system_clock,
    ):
        self.spark = spark
        self.database = database
        self.clock = clock
        self.storage = Storage(spark, root)
        self.root = self.storage.root
        self._tables: dict[str, StoredTable] = {}
        self._lock = threading.Lock()
        tune_for_streams(spark)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote(database)} LOCATION {literal(self.root)}"
        )

    def qualify(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view in this warehouse."""
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_]*", name):
            raise ValueError(
                f"A table name has only letters, digits and inner underscores, unlike {name!r}."
            )
        return f"{quote(self.database)}.{quote(name)}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the given stream."""
        return f"{self.root}/_checkpoints/{stream_name}"

    def table(
        self, name: str, comment: str | None = None, location: str | None = None
    ) -> Table:
        """Return a table for appends and full overwrites, stored under `root` or at `location`."""
        return self._get(Table, name, comment=comment, location=location)

    def keyed_table(
        self,
        name: str,
        keys: Sequence[str],
        comment: str | None = None,
        **view_options: Any,
    ) -> KeyedTable:
        """Return a table for frequent upserts on `keys`. See `KeyedTable` for what `view_options` hide from readers."""
        return self._get(KeyedTable, name, keys=keys, comment=comment, **view_options)

    def partitioned_table(
        self, name: str, partition_column: str, comment: str | None = None
    ) -> PartitionedTable:
        """Return a table that supports partition-level overwrites."""
        return self._get(
            PartitionedTable, name, partition_column=partition_column, comment=comment
        )

    def log_table(self, name: str, schema_ddl: str) -> LogTable:
        """Return a table for logging a few metrics per update."""
        return LogTable(self, name, schema_ddl)

    def open(self, name: str) -> StoredTable:
        """Open an existing table using the table class it was created with."""
        if name in self._tables:
            return self._tables[name]
        history = self._history(name)
        if history.count() == 0:
            raise TableError(f"There is no table {name} in {self.root}.")
        definition = history.read(0)["definition"]
        return self._get(
            _TABLE_CLASSES[definition["kind"]], name, **definition["options"]
        )

    def table_names(self) -> list[str]:
        """List the tables under `root` that can be loaded with `open`."""
        return [
            name
            for name in self.storage.names(self.root)
            if self.storage.exists(self._history(name).folder)
        ]

    def attach(self) -> Self:
        """Register all tables in the session catalog so they can be queried with SQL."""
        for name in self.table_names():
            self.open(name)
        logs_dir = f"{self.root}/{LOGS_FOLDER}"
        for name in (
            self.storage.names(logs_dir) if self.storage.exists(logs_dir) else []
        ):
            if any(
                file.endswith(".json")
                for file in self.storage.names(f"{logs_dir}/{name}")
            ):
                LogTable(self, name)
        return self

    def _history(self, name: str) -> NumberedRecords:
        return NumberedRecords(self.storage, f"{self.root}/{name}/history")

    def _get(self, kind: type[AnyTable], name: str, **options: Any) -> AnyTable:
        with self._lock:
            if name not in self._tables:
                self._tables[name] = kind(self, name, **options)
            table = self._tables[name]
        if not isinstance(table, kind):
            raise TableError(
                f"Table {table.full_name} is a {type(table).__name__}, not a {kind.__name__}."
            )
        return table


def scratch_warehouse(
    spark: SparkSession, prefix: str, clock: Clock = system_clock
) -> Warehouse:
    """Create an empty warehouse in the cluster's shared directory, isolated from other runs."""
    name = unique_name(prefix)
    return Warehouse(spark, f"{get_shared_folder(spark)}/{name}", name, clock)
