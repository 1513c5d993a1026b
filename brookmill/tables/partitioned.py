"""A table with one active directory per partition, so a rewrite only touches the affected partitions."""

from __future__ import annotations

from collections.abc import Collection
from typing import TYPE_CHECKING, Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.sqltext import quote
from brookmill.tables.base import OPEN, Counts, StagedWrite, TableError
from brookmill.tables.history import Version
from brookmill.tables.plain import Table

if TYPE_CHECKING:
    from brookmill.tables.warehouse import Warehouse

PARTITION_COLUMN = "table_partition"


class PartitionedTable(Table):
    """A table partitioned by a single low-cardinality column, such as month.

    Each file holds one partition. Appended files stay in the `OPEN` directory until the next rewrite compacts them.

    Attributes:
        partition_name: SQL expression for a row's partition name. Values that are not path-safe are hex-encoded.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        partition_column: str,
        comment: str | None = None,
    ):
        self.partition_column = partition_column
        value_sql = f"nvl(CAST({quote(partition_column)} AS STRING), '')"
        self.partition_name = rf"IF({value_sql} RLIKE r'\A[a-z0-9_.-]+\z', {value_sql}, '~' || hex({value_sql}))"
        super().__init__(warehouse, name, comment)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition names of the rows in `df`."""
        return [
            row[0] for row in df.selectExpr(self.partition_name).distinct().collect()
        ]

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the current rows of the given partitions without listing other partition directories."""
        appended_df = self.read_folders([OPEN]).filter(
            F.expr(self.partition_name).isin(list(partitions))
        )
        return self.read_folders(partitions).union(appended_df)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], counts: Counts = dict
    ) -> Version:
        """Overwrite `partitions` with `df`. Other partitions are rewritten only if they have uncompacted appends."""
        with self._rewriting():
            uncompacted = {*self.partitions_of(self.read_folders([OPEN]))}.difference(
                partitions
            )
            replaced = {*partitions, *uncompacted, OPEN}
            staged = self._stage(
                self._fit(df).unionByName(
                    self.read_partitions(uncompacted), allowMissingColumns=True
                )
            )
            retained_dirs = self._folders_but(replaced)
            staged_dirs = self._folders_of(staged)
            if conflicts := retained_dirs.keys() & staged_dirs.keys():
                raise TableError(
                    f"Rows for partition {min(conflicts)} of {self.full_name} would hide the stored ones."
                )
            table_rows = (
                self.row_count - self.read_folders(replaced).count() + staged.rows
            )
            return self._publish(
                "MERGE",
                staged.schema,
                retained_dirs | staged_dirs,
                table_rows=table_rows,
                **counts(),
            )

    def _lay_out(
        self, df: DataFrame, prepartitioned: bool
    ) -> tuple[DataFrame, str | None]:
        """Add `PARTITION_COLUMN` and rebalance on it, coalescing small partitions and splitting large ones.

        Pre-partitioned input must already have the column and is returned unchanged.
        """
        if prepartitioned:
            return df, PARTITION_COLUMN
        return (
            df.withColumn(PARTITION_COLUMN, F.expr(self.partition_name)).hint(
                "rebalance", PARTITION_COLUMN
            ),
            PARTITION_COLUMN,
        )

    def _folders_of(self, staged: StagedWrite) -> dict[str, str]:
        dir_names = (
            name
            for name in self.storage.names(f"{self.location}/{staged.folder}")
            if name.startswith(PARTITION_COLUMN)
        )
        return {
            name.removeprefix(f"{PARTITION_COLUMN}="): f"{staged.folder}/{name}"
            for name in dir_names
        }

    def _options(self) -> dict[str, Any]:
        return {"partition_column": self.partition_column}
