"""Stateful streaming writes: merging, deduplication and late data routing.

State never expires, so there is no limit on how late data can arrive.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brookmill.operators.merge import Merge, merge_into
from brookmill.operators.picking import least_per_key
from brookmill.session import run_concurrently
from brookmill.sqltext import quote, quote_all
from brookmill.storage import materialized_for_now
from brookmill.streaming.increments import MicroBatch, for_each_micro_batch
from brookmill.tables import KeyedTable, Table

_MAX_EVENT_TIME_KEY = "newest_second"


def merge_stream(
    stream_df: DataFrame,
    table: Table | KeyedTable,
    merge_spec: Merge,
    null_key_table: Table,
    interval: str | None = None,
    *,
    delivery: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into an existing table exactly once. Rows without a key go to `null_key_table` instead."""
    null_key_table.create(stream_df.schema)

    def merge_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(table):
            merge_into(
                table, batch.rows.filter(merge_spec.has_key), merge_spec, batch.marks
            )

    def process_batch(batch: MicroBatch) -> None:
        run_concurrently(
            table.spark,
            lambda: merge_batch(batch),
            lambda: batch.append_once(
                null_key_table, batch.rows.filter(f"NOT {merge_spec.has_key}")
            ),
        )

    return for_each_micro_batch(
        stream_df, table, process_batch, interval, delivery=delivery
    )


def append_deduplicated(
    stream_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    order_by: Sequence[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Append one row per key, however late duplicates arrive. Within a micro-batch, keep the lowest `order_by` row.

    Rows with a null key are dropped. The target table is never read: Spark's state store tracks a row count per key,
    and a key is new if all of its rows so far are in the current micro-batch.
    """
    table.create(stream_df.schema)
    keyed_df = stream_df.dropna(subset=list(keys))
    running_counts_df = keyed_df.groupBy(*quote_all(keys)).agg(
        F.expr("count(1) AS __balance")
    )
    rows_and_counts_df = keyed_df.selectExpr("*", "-1L AS __balance").unionByName(
        running_counts_df, allowMissingColumns=True
    )

    def process_batch(batch: MicroBatch) -> None:
        # Materialize even on a replay, because Spark commits state only if the whole micro-batch is computed.
        with materialized_for_now(batch.rows) as batch_df:
            prior_counts_df = batch_df.groupBy(*quote_all(keys)).agg(
                F.expr("sum(__balance) AS __earlier_rows")
            )
            deduplicated_df = least_per_key(
                batch_df.filter("__balance < 0").drop("__balance"), keys, order_by
            )
            batch.append_once(
                table,
                deduplicated_df.join(
                    prior_counts_df.filter("__earlier_rows = 0"),
                    list(keys),
                    "left_semi",
                ),
            )

    return for_each_micro_batch(
        rows_and_counts_df, table, process_batch, interval, mode="update"
    )


def route_late_rows(
    stream_df: DataFrame,
    event_time_column: str,
    allowed_lateness: timedelta,
    on_time_table: Table,
    late_table: Table,
    interval: str | None = None,
    *,
    delivery: str | None = None,
) -> StreamingQuery:
    """Split off rows that are more than `allowed_lateness` behind the max event time of all earlier micro-batches.

    A watermark would drop them. Here they go to `late_table` with `seconds_behind`, and the rest to `on_time_table`.
    Each table commits the max event time with its own rows, so a failure between the two writes cannot shift it.
    """
    event_seconds_expr = f"unix_seconds({quote(event_time_column)})"
    is_late = f"coalesce(seconds_behind > {allowed_lateness.total_seconds()}, false)"
    on_time_table.create(stream_df.schema)
    late_table.create(stream_df.selectExpr("*", "0L AS seconds_behind").schema)

    def append_matching_rows(batch: MicroBatch, table: Table, condition: str) -> None:
        if not batch.is_new_to(table):
            return
        previous_max = table.mark(_MAX_EVENT_TIME_KEY)
        previous_max_expr = (
            f"CAST({'NULL' if previous_max is None else previous_max} AS BIGINT)"
        )
        observation = Observation()
        matching_df = (
            batch.rows.observe(
                observation,
                F.expr(
                    f"greatest(max({event_seconds_expr}), {previous_max_expr}) AS {_MAX_EVENT_TIME_KEY}"
                ),
            )
            .selectExpr(
                "*",
                f"nvl({previous_max_expr}, {event_seconds_expr}) - {event_seconds_expr} AS seconds_behind",
            )
            .filter(condition)
        )
        table.append(
            matching_df.select(table.schema.names),
            marks=lambda: batch.marks | observation.get,
        )

    def process_batch(batch: MicroBatch) -> None:
        run_concurrently(
            late_table.spark,
            lambda: append_matching_rows(batch, late_table, is_late),
            lambda: append_matching_rows(batch, on_time_table, f"NOT {is_late}"),
        )

    return for_each_micro_batch(
        stream_df, on_time_table, process_batch, interval, delivery=delivery
    )
