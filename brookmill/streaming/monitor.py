"""Helpers to monitor, await and stop streaming queries."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from brookmill.session import create_small_df

STATUS_COLUMNS = (
    "stream_name STRING, is_active BOOLEAN, activity STRING, data_available BOOLEAN, last_increment BIGINT, "
    "input_rows BIGINT, input_rows_per_second DOUBLE, processed_rows_per_second DOUBLE, state_rows BIGINT"
)

_POLL_SECONDS = 0.02


def list_active_streams(spark: SparkSession, prefix: str = "") -> list[StreamingQuery]:
    """Return the session's active streams whose names start with `prefix`. Streams are named `<database>.<table>`."""
    return [
        query for query in spark.streams.active if (query.name or "").startswith(prefix)
    ]


def get_stream_status(
    spark: SparkSession, queries: list[StreamingQuery] | None = None
) -> DataFrame:
    """Return one row per stream (default: all active) with its status and latest non-empty micro-batch metrics."""
    return create_small_df(
        spark,
        map(
            _build_status_record,
            list_active_streams(spark) if queries is None else queries,
        ),
        STATUS_COLUMNS,
    )


def stop_streams(spark: SparkSession, prefix: str) -> list[StreamingQuery]:
    """Stop the streams whose names start with `prefix`, and return them."""
    queries = list_active_streams(spark, prefix)
    for query in queries:
        query.stop()
    return queries


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield the query and stop it on exit, even if the block raises."""
    try:
        yield query
    finally:
        query.stop()


def catch_up(query: StreamingQuery) -> None:
    """Block until the stream has processed all data available at the time of the call."""
    # The first call can return early if an in-flight trigger polled the source just before it.
    query.processAllAvailable()
    query.processAllAvailable()


def await_input(
    query: StreamingQuery, min_rows: int, timeout_seconds: float = 3_600
) -> None:
    """Block until the current run of the stream has committed at least `min_rows` input rows.

    Unlike `catch_up`, this does not wait for idle triggers, which matters when the trigger interval is long.
    """
    deadline = time.monotonic() + timeout_seconds
    row_counts_by_batch: dict[int, int] = {}
    while sum(row_counts_by_batch.values()) < min_rows:
        if query.awaitTermination(_POLL_SECONDS):
            return
        if time.monotonic() > deadline:
            raise TimeoutError(
                f"Stream {query.name} has read {sum(row_counts_by_batch.values())} of {min_rows} rows."
            )
        row_counts_by_batch |= {
            progress.batchId: progress.numInputRows
            for progress in query.recentProgress
            if progress.numInputRows
        }


def _build_status_record(query: StreamingQuery) -> dict[str, Any]:
    status = query.status
    record = {
        "stream_name": query.name,
        "is_active": query.isActive,
        "activity": status["message"],
        "data_available": status["isDataAvailable"],
    }
    if last_progress := next(
        (
            progress
            for progress in reversed(query.recentProgress)
            if progress.numInputRows
        ),
        None,
    ):
        record |= {
            "last_increment": last_progress.batchId,
            "input_rows": last_progress.numInputRows,
            "input_rows_per_second": last_progress.inputRowsPerSecond,
            "processed_rows_per_second": last_progress.processedRowsPerSecond,
            "state_rows": sum(
                operator.numRowsTotal for operator in last_progress.stateOperators
            ),
        }
    return record
