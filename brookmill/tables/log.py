"""Log tables for small per-update metrics, such as data quality rule counts and stream progress."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import TYPE_CHECKING, Any

from pyspark.sql import DataFrame

from brookmill.sqltext import literal
from brookmill.storage import escape_glob

if TYPE_CHECKING:
    from brookmill.tables.warehouse import Warehouse

LOGS_FOLDER = "logs.d"


class LogTable:
    """A JSON catalog table with one file per update. Recording an update is idempotent.

    If `columns` is omitted, the schema is inferred from the updates recorded so far.
    """

    def __init__(self, warehouse: Warehouse, name: str, columns: str | None = None):
        self.spark = warehouse.spark
        self.full_name = warehouse.qualify(name)
        self.location = f"{warehouse.root}/{LOGS_FOLDER}/{name}"
        self._columns = columns
        self._storage = warehouse.storage
        self._storage.make_folder(self.location)
        definition = f"{self.full_name} ({columns})" if columns else self.full_name
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {definition} USING json LOCATION {literal(self.location)}"
        )

    def record(self, update_id: str, rows: Iterable[Mapping[str, Any]]) -> None:
        """Write `rows` for `update_id`, unless that update has already been recorded."""
        path = f"{self.location}/{update_id}.json"
        if not self._storage.exists(path):
            self._storage.create_text(
                path, "".join(json.dumps(row) + "\n" for row in rows)
            )
            self.spark.catalog.refreshTable(self.full_name)

    def read(self) -> DataFrame:
        return self.spark.read.json(escape_glob(self.location), self._columns)
