"""Change data capture (CDC): build current-state or history tables from a feed of inserts, updates and deletes.

Changes are ordered by sequence, so arrival order, batching and duplicates do not affect the result. For changes
with the same key and sequence, a delete takes precedence, followed by the greatest values in column order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brookmill.operators.ordered import SkewAwareWindow
from brookmill.operators.picking import greatest_per_key
from brookmill.sqltext import join_quoted_names, quote, quote_all

SEQUENCE = "__start_at"
END_AT = "__end_at"
DELETED = "__deleted"


@dataclass(frozen=True)
class ChangeFeed:
    """Change feed configuration. Any change that is neither a delete nor a truncate is a full-row upsert.

    Attributes:
        keys: the columns that identify a row.
        sequence: the columns that order the changes, compared left to right.
        delete_when: a SQL condition that marks a delete.
        truncate_when: a SQL condition that marks a truncate, which discards every change at or below its sequence.
        exclude: metadata columns to drop from the output, such as the operation.
        ties: tie-breaker columns, compared before the remaining columns.
    """

    keys: Sequence[str]
    sequence: Sequence[str]
    delete_when: str | None = None
    truncate_when: str | None = None
    exclude: Sequence[str] = ()
    ties: Sequence[str] = ()

    @property
    def sequence_value(self) -> str:
        return (
            quote(self.sequence[0])
            if len(self.sequence) == 1
            else f"struct({join_quoted_names(self.sequence)})"
        )

    @property
    def is_delete(self) -> str:
        return f"coalesce({self.delete_when or 'false'}, false)"

    @property
    def is_truncate(self) -> str:
        return f"({_all_not_null_sql(self.sequence)} AND coalesce({self.truncate_when or 'false'}, false))"

    @property
    def is_row_change(self) -> str:
        """SQL condition matching changes that have a non-null key and sequence and are not truncates."""
        return f"({_all_not_null_sql([*self.keys, *self.sequence])} AND NOT {self.is_truncate})"


def _all_not_null_sql(columns: Sequence[str]) -> str:
    return " AND ".join(f"{quote(name)} IS NOT NULL" for name in columns)


def normalize_changes(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Convert row-level changes to a standard schema: the data columns, the sequence and a delete flag."""
    columns = quote_all(name for name in changes.columns if name not in feed.exclude)
    return changes.filter(feed.is_row_change).selectExpr(
        *columns,
        f"{feed.sequence_value} AS {SEQUENCE}",
        f"{feed.is_delete} AS {DELETED}",
    )


def get_latest_events(events: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return the latest event per key. Deletes are kept as tombstones to compare with late-arriving changes."""
    return greatest_per_key(events, feed.keys, [SEQUENCE, DELETED, *feed.ties])


def deduplicate_events(events: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Keep the highest-precedence event for each key and sequence."""
    return greatest_per_key(events, [*feed.keys, SEQUENCE], [DELETED, *feed.ties])


def filter_after_truncate(events: DataFrame, truncated_at: Column) -> DataFrame:
    """Return events with a sequence greater than `truncated_at`, or all events if it is null."""
    return events.filter(F.coalesce(F.expr(SEQUENCE) > truncated_at, F.lit(True)))


def build_validity_intervals(
    events: DataFrame, feed: ChangeFeed, track: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate events, including deletes, and set `__end_at` to the start of the next event for the same key.

    If `track` is given, keep only those data columns and drop events that do not change them.
    """
    window = SkewAwareWindow(events, feed.keys, [SEQUENCE])
    versions = deduplicate_events(events, feed)
    if track is not None:
        state = f"struct({join_quoted_names([DELETED, *track])})"
        versions = versions.selectExpr(
            *quote_all([*feed.keys, *track]), SEQUENCE, DELETED
        )
        versions = (
            window.with_previous(versions, state, "__before")
            .filter(f"NOT __before <=> {state}")
            .drop("__before")
        )
    return window.with_next(versions, SEQUENCE, END_AT)


def build_scd_type1(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return the latest row for each key that is not deleted (slowly changing dimension, type 1)."""
    events = normalize_changes(changes, feed)
    if feed.truncate_when:
        last_truncate = changes.filter(feed.is_truncate).selectExpr(
            f"max({feed.sequence_value})"
        )
        events = filter_after_truncate(events, last_truncate.scalar())
    return (
        get_latest_events(events, feed).filter(f"NOT {DELETED}").drop(SEQUENCE, DELETED)
    )


def build_scd_type2(
    changes: DataFrame, feed: ChangeFeed, track: Sequence[str] | None = None
) -> DataFrame:
    """Return the version history of each row (slowly changing dimension, type 2). Truncates are ignored.

    A version is valid from `__start_at` (inclusive) to `__end_at` (exclusive, null while current). A delete closes
    a version without opening a new one. With `track`, an update opens a version only if it alters a tracked column.
    """
    return (
        build_validity_intervals(normalize_changes(changes, feed), feed, track)
        .filter(f"NOT {DELETED}")
        .drop(DELETED)
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the changes from `old_df` to `new_df`. Both snapshots must have one row per key.

    Returns the keys, `change_type` (INSERT, UPDATE or DELETE) and the new values, or the old ones for a delete.
    """
    value_cols = [name for name in new_df.columns if name not in keys]
    before = old_df.selectExpr(
        *quote_all(keys), f"struct({join_quoted_names(value_cols)}) AS __old"
    )
    after = new_df.selectExpr(
        *quote_all(keys), f"struct({join_quoted_names(value_cols)}) AS __new"
    )
    return (
        before.join(after, list(keys), "full_outer")
        .filter("NOT __old <=> __new")
        .selectExpr(
            *quote_all(keys),
            "CASE WHEN __old IS NULL THEN 'INSERT' WHEN __new IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS change_type",
            *[
                f"coalesce(__new, __old).{name} AS {name}"
                for name in quote_all(value_cols)
            ],
        )
    )
