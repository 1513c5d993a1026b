"""Apply a streaming change data capture (CDC) feed to tables, handling out-of-order events."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brookmill.operators import cdc
from brookmill.operators.cdc import DELETED, END_AT, SEQUENCE, ChangeFeed
from brookmill.operators.ranges import point_to_json, point_type
from brookmill.session import run_concurrently
from brookmill.sqltext import literal, quote_all, null_safe_equals_sql
from brookmill.storage import materialized_for_now
from brookmill.streaming.increments import MicroBatch, for_each_micro_batch
from brookmill.tables import Warehouse

_TRUNCATED_AT_KEY = "truncated_at"


class ChangeTarget(ABC):
    """Target table of a change feed, exposed to readers as `name`.

    The `state` table retains tombstones to handle late-arriving changes, and `<name>_ignored` collects changes that
    cannot be applied. Each micro-batch writes only the affected rows; compact `state` periodically.
    """

    _hidden_columns: tuple[str, ...]
    # Columns that distinguish stored versions of the same key.
    _version_columns: tuple[str, ...] = ()
    # Delivery column, set by targets that report per delivery; see `for_each_micro_batch`.
    _delivery: str | None = None

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        feed: ChangeFeed,
        comment: str | None = None,
    ):
        self.warehouse = warehouse
        self.name = name
        self.full_name = warehouse.qualify(name)
        self.feed = feed
        self.state = warehouse.keyed_table(
            name,
            [*feed.keys, *self._version_columns],
            comment or "The target of a change feed",
            shown_if=f"NOT {DELETED}",
            hidden=self._hidden_columns,
        )
        self.ignored = warehouse.table(
            f"{name}_ignored", f"Changes that could not be applied to {name}"
        )

    def start(
        self,
        changes_df: DataFrame,
        interval: str | None = None,
        *,
        then: Callable[[], object] | None = None,
    ) -> StreamingQuery:
        """Add any missing feed columns to the target and start a query that applies each micro-batch exactly once.

        The `then` callback runs after every micro-batch, including replays, to refresh downstream data.
        """
        self._create(changes_df)

        def process_batch(batch: MicroBatch) -> None:
            run_concurrently(
                self.warehouse.spark,
                lambda: batch.is_new_to(self.state) and self._apply(batch),
                lambda: batch.append_once(
                    self.ignored, batch.rows.filter(f"NOT {self._is_usable()}")
                ),
            )
            if then:
                then()

        return for_each_micro_batch(
            changes_df, self.state, process_batch, interval, delivery=self._delivery
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the rows visible to readers at the current version."""
        return self.state.read()

    def _create(self, changes_df: DataFrame) -> None:
        self.state.accept(self._state_rows(changes_df).schema)
        self.ignored.accept(changes_df.schema)

    def _stored_rows_for(self, events_df: DataFrame) -> DataFrame:
        return self.state.rows_of(events_df.select(*quote_all(self.feed.keys)))

    @abstractmethod
    def _state_rows(self, changes_df: DataFrame) -> DataFrame:
        """Convert changes to the state table's schema."""

    @abstractmethod
    def _is_usable(self) -> str:
        """Return a SQL predicate matching the changes that can be applied."""

    @abstractmethod
    def _apply(self, batch: MicroBatch) -> None:
        """Apply an unprocessed micro-batch to the state table."""


class Revision(NamedTuple):
    """The affected rows before and after a micro-batch, and the sequence of the latest truncate."""

    before: DataFrame
    after: DataFrame
    truncated_at: str | None


class CurrentRows(ChangeTarget):
    """Stores the latest row per key (slowly changing dimension, type 1)."""

    _hidden_columns = (SEQUENCE, DELETED)

    def _state_rows(self, changes_df: DataFrame) -> DataFrame:
        return cdc.normalize_changes(changes_df, self.feed)

    def _is_usable(self) -> str:
        return f"({self.feed.is_row_change} OR {self.feed.is_truncate})"

    def _apply(self, batch: MicroBatch) -> None:
        self._store(self._revise(batch.rows), batch)

    def _revise(self, changes_df: DataFrame) -> Revision:
        events_df = self._state_rows(changes_df)
        truncated_at = self._last_truncate(changes_df)
        has_new_truncate = truncated_at != self.state.mark(_TRUNCATED_AT_KEY)
        before_df = (
            self.state.content()
            if has_new_truncate
            else self._stored_rows_for(events_df)
        )
        combined_df = before_df.unionByName(events_df, allowMissingColumns=True)
        if truncated_at:
            combined_df = cdc.filter_after_truncate(
                combined_df, self._sequence_from_json(changes_df, truncated_at)
            )
        return Revision(
            before_df, cdc.get_latest_events(combined_df, self.feed), truncated_at
        )

    def _store(self, revision: Revision, batch: MicroBatch) -> None:
        if revision.truncated_at == self.state.mark(_TRUNCATED_AT_KEY):
            self.state.upsert(revision.after, marks=batch.marks)
        else:
            marks = {**batch.marks, _TRUNCATED_AT_KEY: revision.truncated_at}
            self.state.replace(revision.after, operation="TRUNCATE", marks=marks)

    def _last_truncate(self, changes_df: DataFrame) -> str | None:
        """Return the highest truncate sequence seen so far, as JSON."""
        stored_sequence = self.state.mark(_TRUNCATED_AT_KEY)
        if not self.feed.truncate_when:
            return stored_sequence
        truncates_df = changes_df.filter(self.feed.is_truncate).selectExpr(
            f"{self.feed.sequence_value} AS {SEQUENCE}"
        )
        if stored_sequence:
            truncates_df = cdc.filter_after_truncate(
                truncates_df, self._sequence_from_json(changes_df, stored_sequence)
            )
        latest_row = (
            truncates_df.orderBy(SEQUENCE, ascending=False)
            .selectExpr(point_to_json(f"struct({SEQUENCE})"))
            .first()
        )
        return latest_row[0] if latest_row else stored_sequence

    def _sequence_from_json(self, changes_df: DataFrame, sequence_json: str) -> Column:
        struct_type = point_type(
            changes_df, f"struct({self.feed.sequence_value} AS {SEQUENCE})"
        )
        return F.expr(
            f"from_json({literal(sequence_json)}, {literal(struct_type)}).{SEQUENCE}"
        )


class RowHistory(ChangeTarget):
    """Stores the full row history with `__start_at` and `__end_at` (slowly changing dimension, type 2).

    Validity intervals are recomputed for every key in a micro-batch, since a late-arriving change splits an interval.
    Only incoming versions and versions whose `__end_at` changed are written.
    """

    _hidden_columns = (DELETED,)
    _version_columns = (SEQUENCE,)

    def _state_rows(self, changes_df: DataFrame) -> DataFrame:
        return cdc.normalize_changes(changes_df, self.feed).selectExpr(
            "*", f"IF(false, {SEQUENCE}, NULL) AS {END_AT}"
        )

    def _is_usable(self) -> str:
        return self.feed.is_row_change

    def _apply(self, batch: MicroBatch) -> None:
        events_df = cdc.normalize_changes(batch.rows, self.feed)
        if self.state.is_empty:
            self.state.upsert(
                cdc.build_validity_intervals(events_df, self.feed), marks=batch.marks
            )
            return
        with materialized_for_now(self._stored_rows_for(events_df)) as stored_df:
            self.state.upsert(
                self._revised_versions(stored_df, events_df), marks=batch.marks
            )

    def _revised_versions(
        self, stored_df: DataFrame, events_df: DataFrame
    ) -> DataFrame:
        versions_df = cdc.build_validity_intervals(
            stored_df.drop(END_AT).unionByName(events_df, allowMissingColumns=True),
            self.feed,
        )
        unmatched_df = stored_df.join(
            events_df.select(*quote_all(self.state.keys)).distinct(),
            self.state.keys,
            "left_anti",
        )
        is_unchanged = F.expr(
            null_safe_equals_sql([*self.state.keys, END_AT], "revised", "uncontested")
        )
        return versions_df.alias("revised").join(
            unmatched_df.alias("uncontested"), is_unchanged, "left_anti"
        )
