"""A streaming count aggregation with a durable progress log."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brookmill.sqltext import quote
from brookmill.streaming.increments import MicroBatch, for_each_micro_batch
from brookmill.tables import Warehouse

_LOG_COLUMNS = "delivery INT, input_rows BIGINT, total_rows BIGINT, groups_tracked BIGINT, duration_ms BIGINT"
_TOTALS_EXPRS = (
    "max(last_delivery) AS delivery",
    "nvl(sum(row_count), 0) AS total_rows",
    "count(1) AS groups_tracked",
)


class LoggedGroupCounter:
    """Maintains `row_count` per group in table `name` and logs one metrics row per micro-batch to `<name>_progress`.

    Spark notifies progress listeners after a micro-batch commits, so a crash can lose entries. These metrics are
    observed during the write and logged before the commit, which gives exactly one entry per micro-batch.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, groups: Sequence[str], delivery: str
    ):
        self.counts = warehouse.table(name, f"Rows per {', '.join(groups)}")
        self.log = warehouse.log_table(f"{name}_progress", _LOG_COLUMNS)
        self._groups = list(groups)
        self._delivery = delivery

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the count. Each micro-batch is logged with the highest delivery number seen so far."""
        counts_df = stream_df.groupBy(*self._groups).agg(
            F.expr("count(1) AS row_count"),
            F.expr(f"max({quote(self._delivery)}) AS last_delivery"),
        )
        self.counts.create(counts_df.schema)
        return for_each_micro_batch(
            counts_df, self.counts, self._store, interval, mode="complete"
        )

    def _store(self, batch: MicroBatch) -> None:
        start_time = time.monotonic()
        previous_total = self.counts.mark("total_rows", 0)
        observation = Observation()

        def log_progress() -> None:
            if input_rows := observation.get["total_rows"] - previous_total:
                duration_ms = int((time.monotonic() - start_time) * 1000)
                self.log.record(
                    batch.name,
                    [
                        {
                            **observation.get,
                            "input_rows": input_rows,
                            "duration_ms": duration_ms,
                        }
                    ],
                )

        self.counts.replace(
            batch.rows.observe(observation, *map(F.expr, _TOTALS_EXPRS)),
            check=log_progress,
            marks=lambda: {"total_rows": observation.get["total_rows"]},
        )
