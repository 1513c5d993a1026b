"""Incremental batch ingestion that loads each source file exactly once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brookmill.schemas import merge_schemas
from brookmill.session import create_small_df
from brookmill.sources.files import (
    RESCUED_COLUMN,
    SOURCE_FILE_COLUMN,
    Readable,
    file_name,
)
from brookmill.sources.inventory import list_data_files
from brookmill.storage import Storage
from brookmill.tables import Table

FILES_PER_LOAD = 100_000

_LEDGER_COLUMNS = f"{SOURCE_FILE_COLUMN} STRING, load_no INT"
_LAST_LOAD_KEY = "last_file_load"


@dataclass(frozen=True)
class LoadResult:
    files_loaded: int
    rows_added: int


class FileLedger:
    """Persistent log of the files ingested into a table and their load numbers.

    Entries are visible only after the target table commits the load, so data and ledger are updated atomically.
    """

    def __init__(self, target: Table):
        self._target = target
        self._entries = target.warehouse.table(
            f"{target.name}_files", f"Files loaded into {target.name}"
        )

    @property
    def last_load(self) -> int:
        return self._target.mark(_LAST_LOAD_KEY, 0)

    def read(self) -> DataFrame:
        """Return `source_file` and `load_no` for every loaded file."""
        return (
            self._entries.create(_LEDGER_COLUMNS)
            .read()
            .filter(f"load_no <= {self.last_load}")
        )

    def record(self, load_no: int, files: Sequence[str]) -> None:
        """Record a load's files, replacing any entries from a failed attempt with the same load number."""
        records = ({SOURCE_FILE_COLUMN: uri, "load_no": load_no} for uri in files)
        entries_df = create_small_df(
            self._target.spark, records, _LEDGER_COLUMNS
        ).coalesce(1)
        if self._entries.mark(_LAST_LOAD_KEY) == load_no:
            self._entries.replace(self.read().union(entries_df))
        else:
            self._entries.append(entries_df, marks={_LAST_LOAD_KEY: load_no})


class FileLoader:
    """Appends files from landing folders to a table, skipping those already loaded.

    Files are identified by path, so a file overwritten in place is not reloaded. Each row records its origin
    in `source_file`. A failed load is invisible to readers and is retried with the same load number.
    """

    def __init__(self, table: Table, ledger: FileLedger | None = None):
        self.table = table
        self.ledger = ledger or FileLedger(table)

    def load(
        self,
        folder: str,
        file_format: Readable,
        *,
        pattern: str | None = None,
        add_columns: bool = False,
        files_per_load: int = FILES_PER_LOAD,
        load_no: int = 1,
    ) -> LoadResult:
        """Load all new files under `folder` in batches of at most `files_per_load`.

        The schema is inferred from the whole backlog first, so the result does not depend on `files_per_load`.
        New columns are added to the table if `add_columns` is set; otherwise they fail the load.
        Each load uses the next available number from `load_no`, so a scheduler can pass its own run number.
        """
        if not Storage(self.table.spark, folder).exists(folder):
            return LoadResult(0, 0)
        with self.table.writing():
            files, rows_added = self._new_files(folder, pattern), 0
            known_schema = self.table.schema if self.table.exists else StructType()
            if len(files) > files_per_load:
                known_schema = merge_schemas(
                    known_schema, self._read(files, file_format, known_schema).schema
                )
            for batch in batched(files, files_per_load):
                next_load_no = max(load_no, self.ledger.last_load + 1)
                rows_added += self._append(
                    next_load_no,
                    batch,
                    self._read(batch, file_format, known_schema),
                    add_columns,
                )
        return LoadResult(len(files), rows_added)

    def rows_per_file(self) -> DataFrame:
        """Return `file_name`, `load_no` and the table's `row_count` per loaded file, including files with no rows."""
        counts_df = self.table.read().groupBy(SOURCE_FILE_COLUMN).count()
        return (
            self.ledger.read()
            .join(counts_df, SOURCE_FILE_COLUMN, "left")
            .select(
                file_name().alias("file_name"),
                "load_no",
                F.expr("coalesce(count, 0) AS row_count"),
            )
        )

    def _new_files(self, folder: str, pattern: str | None) -> list[str]:
        """List files not yet loaded. Collecting them is cheap, since the driver already holds the full listing."""
        files_df = list_data_files(self.table.spark, [folder], pattern).select(
            SOURCE_FILE_COLUMN
        )
        new_files_df = (
            files_df.join(self.ledger.read(), SOURCE_FILE_COLUMN, "left_anti")
            if self.ledger.last_load
            else files_df
        )
        return sorted(row[0] for row in new_files_df.collect())

    def _read(
        self, files: Sequence[str], file_format: Readable, known_schema: StructType
    ) -> DataFrame:
        return file_format.read(
            self.table.spark, [unquote(uri) for uri in files], known_schema
        )

    def _append(
        self, load_no: int, files: Sequence[str], df: DataFrame, add_columns: bool
    ) -> int:
        allowed_columns = {
            RESCUED_COLUMN,
            *(
                name.lower()
                for name in (self.table.schema.names if self.table.exists else [])
            ),
        }
        version = self.table.append(
            df,
            add_columns=add_columns
            or allowed_columns.issuperset(name.lower() for name in df.columns),
            marks={_LAST_LOAD_KEY: load_no},
            check=lambda: self.ledger.record(load_no, files),
        )
        return version.rows_inserted
