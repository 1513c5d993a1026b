"""The table history entry recorded for each commit."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

HISTORY_SCHEMA = (
    "version INT, operation STRING, rows_inserted BIGINT, rows_updated BIGINT, table_rows BIGINT, "
    "written_at TIMESTAMP, folders MAP<STRING, STRING>"
)


@dataclass(frozen=True)
class Version:
    """A single commit and the resulting table state.

    Attributes:
        table_rows: total row count, or None after an upsert that did not read the rows it replaced.
        folders: live folder paths relative to the table location, keyed by name.
        marks: job metadata committed with the data, such as the last micro-batch applied.
        definition: the table type and options, used to reopen the table in a later session.
        appended: for an append, the folder where its data was staged before being moved into the open folder.
    """

    version: int
    operation: str
    table_rows: int | None
    written_at: str
    columns: str
    folders: dict[str, str]
    marks: dict[str, Any]
    definition: dict[str, Any]
    rows_inserted: int = 0
    rows_updated: int = 0
    appended: str | None = None

    def __str__(self) -> str:
        changes = f"{self.rows_inserted} rows inserted, {self.rows_updated} updated"
        return f"version {self.version}, {self.operation}, {changes}"
