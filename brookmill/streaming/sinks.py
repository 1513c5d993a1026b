"""Streaming table sinks: append, validated append, overwrite and upsert."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from brookmill.operators.quality import ValidatedTable
from brookmill.streaming.increments import MicroBatch, for_each_micro_batch
from brookmill.tables import KeyedTable, Table

Transform = Callable[[DataFrame], DataFrame]


def append_stream(
    stream_df: DataFrame,
    table: Table,
    interval: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append every row exactly once. Batch jobs and other streams with a distinct `name` may share the table."""
    table.accept(stream_df.schema)
    return for_each_micro_batch(
        stream_df,
        table,
        lambda batch: batch.append_once(table, batch.rows),
        interval,
        name=name,
    )


def append_validated_stream(
    stream_df: DataFrame,
    transform: Transform,
    target: ValidatedTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Transform and append each micro-batch, applying the target's data quality rules.

    `transform` is called for every micro-batch, so it sees the current state of any lookup tables it reads.
    """
    target.table.create(transform(stream_df).schema)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(target.table):
            target.append(
                transform(batch.rows), update_id=batch.name, marks=batch.marks
            )

    return for_each_micro_batch(stream_df, target.table, process_batch, interval)


def overwrite_with_aggregate(
    aggregate_df: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Overwrite the table with the complete result of a streaming aggregation whenever new rows arrive."""
    table.create(aggregate_df.schema)
    return for_each_micro_batch(
        aggregate_df,
        table,
        lambda batch: table.replace(batch.rows),
        interval,
        mode="complete",
    )


def upsert_aggregate(
    aggregate_df: DataFrame, table: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregation by upserting only the groups changed in each micro-batch.

    The aggregation must be grouped by the table's keys. Replays are idempotent because they write the same totals.
    """
    table.create(aggregate_df.schema)
    return for_each_micro_batch(
        aggregate_df,
        table,
        lambda batch: table.upsert(batch.rows),
        interval,
        mode="update",
    )
