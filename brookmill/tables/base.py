"""The commit protocol shared by all stored tables: stage the data, commit a history entry and publish to readers."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict
from datetime import UTC
from typing import TYPE_CHECKING, Any, NamedTuple, Self

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brookmill.schemas import Schema, to_struct_type, fields_to_ddl, merge_schemas
from brookmill.session import create_empty_df
from brookmill.sqltext import literal
from brookmill.storage import NumberedRecords, Storage, escape_glob
from brookmill.tables.history import HISTORY_SCHEMA, Version

if TYPE_CHECKING:
    from brookmill.tables.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Metadata to store with a commit. A callable is evaluated after the data is staged.
CommitMetadata = Mapping[str, Any] | Callable[[], Mapping[str, Any]]
# Pre-commit hook, called after the data is staged. Raising aborts the write.
Check = Callable[[], object]
# Returns `rows_inserted` and `rows_updated` for the history entry. Called after the data is staged.
Counts = Callable[[], Mapping[str, int]]

# Name of the only live folder that accepts appends, one subfolder each. All other live folders are immutable.
OPEN = "(open)"

# The history entry marks a folder as complete, so no _SUCCESS file is needed.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
_LOCATION_PROPERTY = "'brookmill.location'"


class TableError(RuntimeError):
    """Raised when the requested operation is not valid for a table."""


class StagedWrite(NamedTuple):
    """Data that has been written but not yet committed."""

    folder: str
    rows: int
    schema: StructType


class StoredTable:
    """A versioned catalog table. Supports one writer job at a time, whose threads are serialized by `writing`."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        comment: str | None = None,
        location: str | None = None,
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.full_name = warehouse.qualify(name)
        self.comment = comment
        self.storage = Storage(self.spark, location) if location else warehouse.storage
        self.location = self.storage.root if location else f"{warehouse.root}/{name}"
        self.current: Version | None = None
        self._shown: Version | None = None
        self._lock = threading.RLock()
        self._history = NumberedRecords(self.storage, f"{self.location}/history")
        self._catch_up()

    @property
    def exists(self) -> bool:
        return self.current is not None

    @property
    def schema(self) -> StructType:
        return to_struct_type(self._live().columns)

    @property
    def stored_name(self) -> str:
        """Name of the catalog table backed by the data files."""
        return self.full_name

    @property
    def row_count(self) -> int:
        recorded_count = self.current.table_rows if self.current else 0
        return self.content().count() if recorded_count is None else recorded_count

    @property
    def folders(self) -> dict[str, str]:
        """Live folder paths relative to `location`, keyed by name."""
        return self.current.folders if self.current else {}

    @property
    def live_folders(self) -> list[str]:
        return [f"{self.location}/{folder}" for folder in self.folders.values()]

    def mark(self, key: str, default: Any = None) -> Any:
        """Return the commit metadata value for `key`, or `default` if it is not set."""
        return self.current.marks.get(key, default) if self.current else default

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Acquire the write lock and refresh the table to the latest commit from any session."""
        with self._lock:
            self._catch_up()
            yield

    def create(self, schema: Schema) -> Self:
        """Create an empty table if it does not exist."""
        with self.writing():
            if not self.exists:
                self._publish("CREATE", to_struct_type(schema), {}, table_rows=0)
        return self

    def accept(self, schema: Schema) -> None:
        """Create the table with `schema`, or evolve the existing schema by adding the missing columns."""
        with self.writing():
            merged_schema = merge_schemas(
                self.create(schema).schema, to_struct_type(schema)
            )
            if fields_to_ddl(merged_schema) != self._live().columns:
                self._publish(
                    "ADD COLUMNS",
                    merged_schema,
                    self.folders,
                    table_rows=self._live().table_rows,
                )

    def record(self, operation: str) -> Version:
        """Commit a history entry for an operation that changed no data."""
        with self.writing():
            return self._publish(
                operation, self.schema, self.folders, table_rows=self._live().table_rows
            )

    def replace(
        self,
        df: DataFrame,
        *,
        operation: str = "REPLACE",
        marks: CommitMetadata | None = None,
        check: Check | None = None,
        counts: Counts | None = None,
    ) -> Version:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        with self._rewriting():
            staged = self._stage(self._fit(df), check)
            metrics = counts() if counts else {"rows_inserted": staged.rows}
            folders = self._folders_of(staged)
            return self._publish(
                operation,
                staged.schema,
                folders,
                marks,
                table_rows=staged.rows,
                **metrics,
            )

    def rewrite(
        self,
        folder_names: Collection[str],
        df: DataFrame,
        marks: CommitMetadata | None = None,
    ) -> Version:
        """Rewrite the named live folders with the partitioning and sort order of `df`, which must hold the same rows."""
        with self._rewriting():
            staged = self._stage(df, arranged=True)
            retained_folders = self._folders_but(folder_names)
            table_rows = self._live().table_rows if retained_folders else staged.rows
            return self._publish(
                "OPTIMIZE",
                self.schema,
                retained_folders | self._folders_of(staged),
                marks,
                table_rows=table_rows,
            )

    def read(self) -> DataFrame:
        """Return a snapshot of the rows visible to catalog queries. Later writes do not change which files it reads."""
        return self.content()

    def content(self) -> DataFrame:
        """Return the current data, including any rows and columns hidden from readers."""
        return self._content_of(self._readable())

    def read_folders(self, folder_names: Iterable[str]) -> DataFrame:
        """Read the named live folders without listing any others."""
        return self._scan(
            [self.folders[name] for name in folder_names if name in self.folders],
            self.schema,
        )

    def read_version(self, version_number: int) -> DataFrame:
        """Read the folders that were live at a version, including later appends to them. Available until they expire."""
        return self._content_of(self.version(version_number))

    def version(self, version_number: int) -> Version:
        return Version(**self._history.read(version_number))

    def history(self) -> DataFrame:
        """Return the table history, one row per commit."""
        self._live()
        return self.spark.read.schema(HISTORY_SCHEMA).json(
            escape_glob(self._history.folder)
        )

    def _rewriting(self) -> AbstractContextManager[None]:
        """Return the `writing` context for a write that replaces live folders."""
        return self.writing()

    def _live(self) -> Version:
        if self.current is None:
            raise TableError(f"Table {self.full_name} does not exist.")
        return self.current

    def _readable(self) -> Version:
        """Return the latest version visible to readers."""
        # If another thread holds the write lock, this instance is already up to date, so there is no need to block.
        if self._lock.acquire(blocking=False):
            try:
                self._catch_up()
            finally:
                self._lock.release()
        return self._shown or self._live()

    def _next_version(self) -> int:
        return self.current.version + 1 if self.current else 0

    def _options(self) -> dict[str, Any]:
        """Return the constructor arguments that determine the data layout."""
        return {}

    def _catch_up(self) -> None:
        """Load the latest commit from the history, and finish publishing it if its writer was interrupted."""
        version_count = self._history.count(at_least=self._next_version())
        if version_count > self._next_version():
            latest = self.version(version_count - 1)
            kind = latest.definition["kind"]
            options = latest.definition["options"]
            if (kind, options) != (type(self).__name__, self._options()):
                raise TableError(
                    f"Table {self.full_name} is stored as a {kind} with {options}."
                )
            self.current, self.comment = (
                latest,
                self.comment or latest.definition["comment"],
            )
        self._show()

    def _content_of(self, version: Version) -> DataFrame:
        return self._scan(version.folders.values(), version.columns)

    def _scan(self, folders: Iterable[str], schema: Schema) -> DataFrame:
        if paths := [escape_glob(f"{self.location}/{folder}") for folder in folders]:
            # Without this option, Spark would treat scans from before and after an append as identical and reuse one.
            reader = self.spark.read.option(
                "brookmill.version", self._shown.version if self._shown else -1
            )
            return reader.schema(schema).parquet(*paths, recursiveFileLookup=True)
        return create_empty_df(self.spark, schema)

    def _fit(self, df: DataFrame, *, add_columns: bool = True) -> DataFrame:
        """Align `df` to the table schema by column name, placing any new columns last.

        Missing columns are filled with nulls and numeric types are widened. Strings in a numeric column are rejected.
        """
        if not self.exists or fields_to_ddl(df.schema) == self._live().columns:
            return df
        merged_schema = merge_schemas(self.schema, df.schema)
        if len(merged_schema) > len(self.schema) and not add_columns:
            raise TableError(
                f"Table {self.full_name} has no column {merged_schema[len(self.schema)].name}."
            )
        return df.to(to_struct_type(fields_to_ddl(merged_schema)))

    def _new_folder(self) -> str:
        folder = self.storage.new_folder(
            f"{self.location}/data", f"v{self._next_version():06d}"
        )
        return folder.removeprefix(f"{self.location}/")

    def _with_open_folder(self, folders: dict[str, str]) -> dict[str, str]:
        if OPEN not in folders:
            folders = {**folders, OPEN: self._new_folder()}
            self.storage.make_folder(f"{self.location}/{folders[OPEN]}")
        return folders

    def _folders_but(self, excluded_names: Collection[str]) -> dict[str, str]:
        return {
            name: folder
            for name, folder in self.folders.items()
            if name not in excluded_names
        }

    def _folders_of(self, staged: StagedWrite) -> dict[str, str]:
        return {str(self._next_version()): staged.folder}

    def _stage(
        self, df: DataFrame, check: Check | None = None, *, arranged: bool = False
    ) -> StagedWrite:
        """Write `df` to a staging folder that is not visible to readers, then run `check`."""
        folder = self._new_folder()
        observation = Observation()
        output_df, partition_column = self._lay_out(df, arranged)
        try:
            writer = output_df.observe(
                observation, F.expr("count(1) AS rows")
            ).write.options(**_WRITE_OPTIONS)
            writer.parquet(f"{self.location}/{folder}", partitionBy=partition_column)
            if check:
                check()
        except Exception:
            self.storage.remove_own(f"{self.location}/{folder}")
            raise
        return StagedWrite(folder, observation.get["rows"], df.schema)

    def _lay_out(self, df: DataFrame, arranged: bool) -> tuple[DataFrame, str | None]:
        """Return the DataFrame to write and its partition column, if any."""
        return df, None

    def _publish_append(
        self,
        operation: str,
        staged: StagedWrite,
        marks: CommitMetadata | None,
        **metrics: int | None,
    ) -> Version:
        if not staged.rows:
            self.storage.remove_own(f"{self.location}/{staged.folder}")
            return self._publish(
                operation, staged.schema, self.folders, marks, **metrics
            )
        folders = self._with_open_folder(self.folders)
        return self._publish(
            operation, staged.schema, folders, marks, appended=staged.folder, **metrics
        )

    def _publish(
        self,
        operation: str,
        schema: StructType,
        folders: dict[str, str],
        marks: CommitMetadata | None = None,
        **version_fields: Any,
    ) -> Version:
        """Commit a new version with `folders` as its live folders. Writing the history entry is the commit point."""
        previous = self.current
        if previous is None and self.spark.catalog.tableExists(self.full_name):
            raise self._foreign_table()
        now = self.warehouse.clock().astimezone(UTC).isoformat(timespec="microseconds")
        version = Version(
            version=self._next_version(),
            operation=operation,
            written_at=max(now, previous.written_at) if previous else now,
            columns=fields_to_ddl(schema),
            folders=folders or self._with_open_folder({}),
            marks={
                **(previous.marks if previous else {}),
                **(marks() if callable(marks) else marks or {}),
            },
            definition={
                "kind": type(self).__name__,
                "comment": self.comment,
                "options": self._options(),
            },
            **version_fields,
        )
        self._history.write(version.version, asdict(version))
        self.current = version
        logger.info("%s: %s", self.name, version)
        try:
            self._show()
        except Exception:
            # Do not raise: the caller might retry a write that is already committed.
            logger.warning(
                "%s: readers will see the write when the table is next used.",
                self.name,
                exc_info=True,
            )
        return version

    def _show(self) -> None:
        """Make the current version visible to readers with a single rename or location change. Idempotent."""
        visible, current = self._shown, self.current
        if visible is current:
            return
        if current.appended and self.storage.exists(
            staged_path := f"{self.location}/{current.appended}"
        ):
            self.storage.move(
                staged_path,
                f"{self.location}/{current.folders[OPEN]}/{staged_path.rsplit('/', 1)[-1]}",
            )
        if visible is None or visible.columns != current.columns:
            self._register()
        elif visible.folders != current.folders:
            self.spark.sql(
                f"ALTER TABLE {self.stored_name} SET {self._location_clause()}"
            )
        elif current.appended or current.version > visible.version + 1:
            self.spark.catalog.refreshTable(self.stored_name)
        self._shown = current

    def _location_clause(self) -> str:
        """Build the LOCATION clause. Multiple live folders share one glob so that readers switch to them atomically."""
        first, *others = self.folders.values()
        pattern = f"{escape_glob(self.location)}/{{{','.join([first, *others])}}}"
        return f"LOCATION {literal(pattern if others else f'{self.location}/{first}')}"

    def _register(self) -> None:
        """Register the table in the catalog, or update its existing entry."""
        table_name = self.stored_name
        target_schema = to_struct_type(self._stored_columns())
        if self.spark.catalog.tableExists(table_name):
            if (
                self.spark.sql(
                    f"SHOW TBLPROPERTIES {table_name} ({_LOCATION_PROPERTY})"
                )
                .collect()[0]
                .value
                != self.location
            ):
                raise self._foreign_table()
            self.spark.sql(f"ALTER TABLE {table_name} SET {self._location_clause()}")
            catalog_schema = self.spark.table(table_name).schema
            if fields_to_ddl(catalog_schema) == fields_to_ddl(
                target_schema[: len(catalog_schema)]
            ):
                if new_columns_ddl := fields_to_ddl(
                    target_schema[len(catalog_schema) :]
                ):
                    self.spark.sql(
                        f"ALTER TABLE {table_name} ADD COLUMNS ({new_columns_ddl})"
                    )
                return
            # Nested fields cannot be added in place, so recreate the table. Dropping an external table keeps its files.
            self.spark.sql(f"DROP TABLE {table_name}")
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self._stored_columns()}) USING parquet OPTIONS (recursiveFileLookup true) "
            f"{self._location_clause()} {self._comment_clause()} "
            f"TBLPROPERTIES ({_LOCATION_PROPERTY} = {literal(self.location)})"
        )

    def _stored_columns(self) -> str:
        return self._live().columns

    def _comment_clause(self) -> str:
        return f"COMMENT {literal(self.comment)}" if self.comment else ""

    def _foreign_table(self) -> TableError:
        return TableError(
            f"The catalog has a table {self.full_name} that is not stored at {self.location}."
        )
