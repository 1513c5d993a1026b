"""Run batch logic on each micro-batch of a stream, with idempotent writes that make replays safe."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from brookmill.operators.deliveries import iter_deliveries
from brookmill.tables import StoredTable, Table


@dataclass(frozen=True)
class MicroBatch:
    """A batch of new rows and its position in the stream.

    Jobs save `marks` as commit metadata with each write. When Spark replays a micro-batch after a failure,
    `is_new_to` identifies the tables that have not committed it yet.
    """

    rows: DataFrame
    stream_id: str
    position: tuple[int, ...]

    @property
    def name(self) -> str:
        return "_".join([self.stream_id, *map(str, self.position)])

    @property
    def marks(self) -> dict[str, Any]:
        return {self._mark_key: list(self.position)}

    @property
    def _mark_key(self) -> str:
        return f"stream:{self.stream_id}"

    def is_new_to(self, table: StoredTable) -> bool:
        """Return True if `table` has not committed this micro-batch or a later one."""
        return tuple(table.mark(self._mark_key, ())) < self.position

    def append_once(
        self, table: Table, df: DataFrame, *, add_columns: bool = False
    ) -> None:
        """Append `df`, derived from this micro-batch, unless it is empty or `table` already committed the batch."""
        with table.writing():
            if self.is_new_to(table):
                table.append(
                    df, add_columns=add_columns, skip_empty=True, marks=self.marks
                )


def for_each_micro_batch(
    stream_df: DataFrame,
    table: StoredTable,
    handler: Callable[[MicroBatch], object],
    interval: str | None,
    *,
    name: str | None = None,
    mode: str = "append",
    delivery: str | None = None,
) -> StreamingQuery:
    """Start a query that writes to `table` by calling `handler` on each micro-batch, in the given output `mode`.

    The query and its checkpoint are named after the table, so a second query writing to it needs its own `name`.
    Without a trigger `interval`, the query processes all available data and terminates.

    If the result depends on batch boundaries, set `delivery` to the name of an integer column. Each delivery is
    then processed as a separate micro-batch, in ascending order, even when a backlog contains several.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it changes exactly when batch IDs reset to 0.
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if delivery is None:
            handler(MicroBatch(batch_df, stream_id, (batch_id,)))
            return
        batch_df.persist()
        try:
            for delivery_id, delivery_df in iter_deliveries(batch_df, delivery):
                handler(MicroBatch(delivery_df, stream_id, (batch_id, delivery_id)))
        finally:
            batch_df.unpersist()

    warehouse = table.warehouse
    name = name or table.name
    return (
        stream_df.writeStream.queryName(f"{warehouse.database}.{name}")
        .option("checkpointLocation", warehouse.checkpoint(name))
        .trigger(**{"processingTime": interval} if interval else {"availableNow": True})
        .outputMode(mode)
        .foreachBatch(process_batch)
        .start()
    )
