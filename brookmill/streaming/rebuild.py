"""An append-only streaming table that supports a full refresh from its source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from brookmill.session import unique_name
from brookmill.streaming.increments import MicroBatch, for_each_micro_batch
from brookmill.streaming.sinks import Transform
from brookmill.tables import Table

_SOURCE_STREAM_KEY = "fed_by_stream"


def append_rebuildable(
    stream_df: DataFrame,
    transform: Transform,
    table: Table,
    interval: str | None = None,
    *,
    full_refresh: bool = False,
) -> StreamingQuery:
    """Transform and append each micro-batch. Existing rows change only on a full refresh.

    A full refresh reprocesses the source with a new checkpoint. Its first micro-batch atomically overwrites the table
    and makes that checkpoint the active one; until then, the existing data and checkpoint remain in effect.
    """
    table.create(transform(stream_df).schema)
    stream_name = (
        unique_name(table.name)
        if full_refresh
        else table.mark(_SOURCE_STREAM_KEY, table.name)
    )

    def process_batch(batch: MicroBatch) -> None:
        if table.mark(_SOURCE_STREAM_KEY, table.name) != stream_name:
            table.replace(
                transform(batch.rows),
                operation="FULL REFRESH",
                marks={**batch.marks, _SOURCE_STREAM_KEY: stream_name},
            )
        elif batch.is_new_to(table):
            batch.append_once(table, transform(batch.rows))

    return for_each_micro_batch(
        stream_df, table, process_batch, interval, name=stream_name
    )
