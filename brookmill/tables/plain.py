"""An unpartitioned table that supports batch and streaming appends, streaming reads and full overwrites."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from brookmill.tables.base import OPEN, Check, CommitMetadata, StoredTable, TableError
from brookmill.tables.history import Version


class Table(StoredTable):
    """A table with atomic appends: an append that raises adds no rows."""

    def create_as(self, df: DataFrame) -> bool:
        """Create the table with the schema and rows of `df`. If it already exists, do nothing and return False."""
        with self.writing():
            if self.exists:
                return False
            self.replace(df, operation="CREATE")
            return True

    def insert(self, df: DataFrame, *, by_name: bool = False) -> Version:
        """Append `df`, matching columns by position or by name. With `by_name`, missing columns are set to null.

        Numeric types are widened. Extra columns and strings for numeric columns are rejected before any write.
        """
        with self.writing():
            columns = self.schema.names
            if not by_name and len(df.columns) != len(columns):
                raise TableError(
                    f"Table {self.full_name} has {len(columns)} columns, not {len(df.columns)}."
                )
            return self.append(df if by_name else df.toDF(*columns), operation="INSERT")

    def append(
        self,
        df: DataFrame,
        *,
        add_columns: bool = False,
        skip_empty: bool = False,
        operation: str = "APPEND",
        marks: CommitMetadata | None = None,
        check: Check | None = None,
    ) -> Version:
        """Append `df`, matching columns by name. Newly added columns are null for existing rows.

        With `skip_empty`, an empty write to an existing table creates no history entry.
        """
        with self.writing():
            staged = self._stage(self._fit(df, add_columns=add_columns), check)
            if skip_empty and self.exists and not staged.rows:
                self.storage.remove_own(f"{self.location}/{staged.folder}")
                return self._live()
            table_rows = self.row_count + staged.rows
            return self._publish_append(
                operation,
                staged,
                marks,
                table_rows=table_rows,
                rows_inserted=staged.rows,
            )

    def stream(self, **options: str) -> DataFrame:
        """Return a streaming DataFrame of existing rows and future appends. This makes the table append-only."""
        with self.writing():
            if OPEN not in self._live().folders:
                self._publish(
                    "FOLLOW",
                    self.schema,
                    self._with_open_folder(self.folders),
                    table_rows=self.row_count,
                )
            if not self.storage.exists(self._followed_flag):
                self.storage.create_text(self._followed_flag, "")
        return self.spark.readStream.options(**options).table(self.full_name)

    @property
    def _followed_flag(self) -> str:
        return f"{self.location}/followed_by_stream"

    def _rewriting(self) -> AbstractContextManager[None]:
        if self.exists and self.storage.exists(self._followed_flag):
            raise TableError(
                f"A stream follows {self.full_name}, so rows can only be appended to it."
            )
        return self.writing()
