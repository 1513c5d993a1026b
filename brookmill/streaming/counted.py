"""Incrementally maintained counts of a change feed's current rows. Unlike a streaming count, these can decrease."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.operators.cdc import DELETED, ChangeFeed
from brookmill.sqltext import quote, quote_all, null_safe_equals_sql
from brookmill.streaming.changes import CurrentRows
from brookmill.streaming.increments import MicroBatch
from brookmill.tables import Warehouse


class ScdType1TableWithCounts(CurrentRows):
    """SCD type 1 table with incrementally updated row counts per group.

    `counts` stores each group with its `count_column`. `movements` logs, per `delivery`, each group whose count
    changed, with the new count and the `difference`.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        feed: ChangeFeed,
        *,
        counts_name: str,
        groups: Sequence[str],
        count_column: str,
        delivery: str,
    ):
        super().__init__(warehouse, name, feed)
        self._groups = quote_all(groups)
        self._count = quote(count_column)
        self._delivery = delivery
        comment = f"Rows of {name} per {', '.join(groups)}"
        self.counts = warehouse.keyed_table(
            counts_name, groups, comment, shown_if=f"{self._count} > 0"
        )
        self.movements = warehouse.table(
            f"{counts_name}_movements", f"Changes of {counts_name} per delivery"
        )

    def _create(self, changes_df: DataFrame) -> None:
        super()._create(changes_df)
        counts_df = changes_df.selectExpr(*self._groups, f"0L AS {self._count}")
        self.counts.create(counts_df.schema)
        self.movements.create(
            counts_df.selectExpr(
                f"0 AS {quote(self._delivery)}", "*", "0L AS difference"
            ).schema
        )

    def _apply(self, batch: MicroBatch) -> None:
        """Apply a micro-batch, computing count deltas from the affected keys only, since all others cancel out.

        Each table is written before its upstream tables, so a replay can complete any missing writes.
        """
        revision = self._revise(batch.rows)
        if batch.is_new_to(self.counts):
            before_df, after_df = (
                df.filter(f"NOT {DELETED}") for df in (revision.before, revision.after)
            )
            deltas_df = after_df.selectExpr(*self._groups, "1L AS moved").union(
                before_df.selectExpr(*self._groups, "-1L")
            )
            updated_counts_df = self._adjusted(deltas_df).persist()
            try:
                delivery_expr = f"{batch.position[-1]} AS {quote(self._delivery)}"
                batch.append_once(
                    self.movements, updated_counts_df.selectExpr(delivery_expr, "*")
                )
                self.counts.upsert(
                    updated_counts_df.drop("difference"), marks=batch.marks
                )
            finally:
                updated_counts_df.unpersist()
        self._store(revision, batch)

    def _adjusted(self, deltas_df: DataFrame) -> DataFrame:
        """Return the new count and `difference` for each group with a non-zero net delta."""
        net_deltas_df = (
            deltas_df.groupBy(*self._groups)
            .agg(F.expr("sum(moved) AS difference"))
            .filter("difference <> 0")
        )
        join_condition = F.expr(
            null_safe_equals_sql(self.counts.keys, "moved", "counted")
        )
        return (
            net_deltas_df.alias("moved")
            .join(self.counts.read().alias("counted"), join_condition, "left")
            .selectExpr(
                *(f"moved.{column}" for column in self._groups),
                f"nvl({self._count}, 0) + difference AS {self._count}",
                "difference",
            )
        )
