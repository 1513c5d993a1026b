"""A merge-on-read table for incremental upserts that writes only the rows of changed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TYPE_CHECKING, Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.skew import prefilter_by_join_keys, lookup_join
from brookmill.sqltext import join_quoted_names, quote_all, null_safe_equals_sql
from brookmill.tables.base import OPEN, Counts, CommitMetadata, StoredTable
from brookmill.tables.history import Version

if TYPE_CHECKING:
    from brookmill.tables.warehouse import Warehouse

_WRITE_COLUMN = "__write"
_KEY_COLUMN = "__key"


class KeyedTable(StoredTable):
    """Appends upserts to `<name>_stored` and exposes the rows of each key's latest upsert through the view `name`.

    Reads require a join against the keys upserted since the last compaction (`operators.layout.compact`).
    Readers see only the rows that match the SQL predicate `shown_if`, without the `hidden` columns.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        comment: str | None = None,
        shown_if: str = "true",
        hidden: Sequence[str] = (),
    ):
        self.keys = list(keys)
        self._shown_if = shown_if
        self._hidden = list(hidden)
        super().__init__(warehouse, name, comment)

    @property
    def stored_name(self) -> str:
        return self.warehouse.qualify(f"{self.name}_stored")

    @property
    def is_empty(self) -> bool:
        return not self.exists or self._live().table_rows == 0

    def read(self) -> DataFrame:
        return self.content().filter(self._shown_if).drop(*self._hidden)

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the rows of `content` that match `keys`, using a null-safe semi join on all columns of `keys`."""
        if self.is_empty:
            return self.read_folders([])
        lookup_keys_df = (
            _with_key_struct(self._fit(keys), keys.columns)
            .select(_KEY_COLUMN)
            .distinct()
        )

        def prefilter(df: DataFrame) -> DataFrame:
            # Filtering on non-key columns could drop a key's latest upsert and expose a stale one.
            if not set(keys.columns) <= set(self.keys):
                return df
            return prefilter_by_join_keys(
                _with_key_struct(df, keys.columns), lookup_keys_df, [_KEY_COLUMN]
            ).drop(_KEY_COLUMN)

        version = self._readable()
        stored_df = _with_key_struct(super()._content_of(version), keys.columns)
        candidates_df = _with_key_struct(
            self._content_of(version, prefilter), keys.columns
        )
        return lookup_join(
            candidates_df, lookup_keys_df, [_KEY_COLUMN], "left_semi", like=stored_df
        ).drop(_KEY_COLUMN)

    def upsert(
        self,
        df: DataFrame,
        *,
        marks: CommitMetadata | None = None,
        counts: Counts | None = None,
    ) -> Version:
        """Upsert `df`, replacing all stored rows with matching keys. Without `counts`, all rows count as updates."""
        with self.writing():
            if self.is_empty:
                return self.replace(df, operation="MERGE", marks=marks, counts=counts)
            aligned_df = self._fit(df)
            staged = self._stage(
                aligned_df.selectExpr(
                    "*", f"{self._next_version()}L AS {_WRITE_COLUMN}"
                )
            )
            metrics = counts() if counts else {"rows_updated": staged.rows}
            previous_count = self._live().table_rows
            table_rows = (
                previous_count + metrics["rows_inserted"]
                if counts and previous_count
                else None
            )
            staged = staged._replace(schema=aligned_df.schema)
            return self._publish_append(
                "MERGE", staged, marks, table_rows=table_rows, **metrics
            )

    def _content_of(
        self,
        version: Version,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the latest rows for each key as of `version`. `prefilter` runs first and may only drop entire keys."""
        if OPEN not in version.folders:
            return prefilter(super()._content_of(version))
        schema_ddl = f"{version.columns}, {_WRITE_COLUMN} BIGINT"
        stored_df = self._scan(version.folders.values(), schema_ddl)
        upserts_df = _with_key_struct(
            prefilter(self._scan([version.folders[OPEN]], schema_ddl)), self.keys
        )
        # Later upserts are appended to the same open folder, so exclude them by version number.
        latest_versions_df = (
            upserts_df.filter(f"{_WRITE_COLUMN} <= {version.version}")
            .groupBy(_KEY_COLUMN)
            .agg(F.max(_WRITE_COLUMN).alias("__latest"))
        )
        joined_df = lookup_join(
            _with_key_struct(prefilter(stored_df), self.keys),
            latest_versions_df,
            [_KEY_COLUMN],
            like=_with_key_struct(stored_df, self.keys),
        )
        return joined_df.filter(f"{_WRITE_COLUMN} <=> __latest").drop(
            _KEY_COLUMN, _WRITE_COLUMN, "__latest"
        )

    def _register(self) -> None:
        super()._register()
        visible_columns = join_quoted_names(
            name for name in self.schema.names if name not in self._hidden
        )
        key_columns = join_quoted_names(self.keys)
        latest_versions_sql = f"SELECT {key_columns}, max({_WRITE_COLUMN}) AS {_WRITE_COLUMN} FROM {self.stored_name} WHERE {_WRITE_COLUMN} > 0 GROUP BY {key_columns}"
        is_superseded = f"{null_safe_equals_sql(self.keys, 'stored', 'latest')} AND nvl(stored.{_WRITE_COLUMN}, 0) < latest.{_WRITE_COLUMN}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.full_name} {self._comment_clause()} AS "
            f"SELECT {visible_columns} FROM {self.stored_name} AS stored ANTI JOIN ({latest_versions_sql}) AS latest ON {is_superseded} "
            f"WHERE {self._shown_if}"
        )

    def _stored_columns(self) -> str:
        return f"{_WRITE_COLUMN} BIGINT, {self._live().columns}"

    def _options(self) -> dict[str, Any]:
        return {"keys": self.keys, "shown_if": self._shown_if, "hidden": self._hidden}


def _with_key_struct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a struct of `columns` as a null-safe join key. Unlike plain columns, structs treat null fields as equal."""
    return df.withColumn(_KEY_COLUMN, F.struct(*quote_all(columns)))
