"""Data quality checks for constraints that sources declare but do not enforce: keys, valid changes, arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.operators.cdc import ChangeFeed
from brookmill.skew import lookup_join
from brookmill.sqltext import literal, join_quoted_names, quote, quote_all

KNOWN_OPERATIONS = ("INSERT", "UPDATE", "DELETE", "TRUNCATE")


def _count_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `__copies`."""
    return df.groupBy(*[F.expr(name) for name in quote_all(df.columns)]).agg(
        F.expr("count(1) AS __copies")
    )


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their `row_count` and number of `distinct_rows`."""
    has_null_key = " OR ".join(f"{quote(key)} IS NULL" for key in keys)
    return (
        _count_duplicate_rows(df)
        .groupBy(*keys)
        .agg(F.expr("sum(__copies) AS row_count"), F.expr("count(1) AS distinct_rows"))
        .filter(f"row_count > 1 OR {has_null_key}")
    )


def audit_change_feed(
    changes: DataFrame, key_col: str, operation_col: str, sequence_col: str
) -> DataFrame:
    """Return the `row_count` for each `problem` in a change feed, including zeros. A row may have several problems.

    The problems are `null_key` (truncates are exempt), `null_sequence`, `unknown_operation`, `repeat` (an exact
    duplicate after the first occurrence) and `conflict` (a different row has the same key and sequence).
    """
    key_col = quote(key_col)
    operation_col = quote(operation_col)
    sequence_col = quote(sequence_col)
    known_operations = ", ".join(map(literal, KNOWN_OPERATIONS))
    checks = {
        "null_key": f"sum(IF({key_col} IS NULL AND NOT {operation_col} <=> 'TRUNCATE', __copies, 0))",
        "null_sequence": f"sum(IF({sequence_col} IS NULL, __copies, 0))",
        "unknown_operation": f"sum(IF({operation_col} IN ({known_operations}), 0, __copies))",
        "repeat": "sum(__copies - 1)",
        "conflict": f"IF({key_col} IS NOT NULL AND {sequence_col} IS NOT NULL AND count(1) > 1, sum(__copies), 0)",
    }
    return (
        _count_duplicate_rows(changes)
        .groupBy(key_col, sequence_col)
        .agg(
            *[
                F.expr(f"{count_expr} AS {quote(name)}")
                for name, count_expr in checks.items()
            ]
        )
        .selectExpr(
            *[f"coalesce(sum({name}), 0) AS {name}" for name in quote_all(checks)]
        )
        .unpivot([], list(checks), "problem", "row_count")
    )


def build_arrival_report(
    changes: DataFrame, feed: ChangeFeed, delivery_col: str
) -> DataFrame:
    """Count changes per delivery by how they compare with their key's high-water mark from earlier deliveries.

    Each change is `unusable`, `first_seen`, `newer`, `same_time`, `stale_after_delete` (older than a delete, so
    applying it in arrival order would reinsert the deleted row) or otherwise `stale`.
    """
    keys = [*feed.keys, delivery_col]
    arrivals = changes.selectExpr(
        *quote_all(keys),
        f"IF({feed.is_row_change}, {feed.sequence_value}, NULL) AS at",
        f"{feed.is_delete} AS deleted",
    )
    # Aggregating first limits the window to one row per key and delivery, however many changes a key has.
    preceding_window = (
        f"PARTITION BY {join_quoted_names(feed.keys)} ORDER BY {quote(delivery_col)} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    high_water_marks = (
        arrivals.filter("at IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.expr("max(at) AS newest"),
            F.expr("max(IF(deleted, at, NULL)) AS newest_delete"),
        )
        .selectExpr(
            *quote_all(keys),
            f"max(newest) OVER ({preceding_window}) AS mark",
            f"max(newest_delete) OVER ({preceding_window}) AS delete_mark",
        )
    )
    status_conditions = {
        "unusable": "at IS NULL",
        "first_seen": "at IS NOT NULL AND mark IS NULL",
        "newer": "at > mark",
        "same_time": "at = mark",
        "stale_after_delete": "at < mark AND mark <=> delete_mark",
        "stale": "at < mark AND NOT mark <=> delete_mark",
    }
    counts = [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in status_conditions.items()
    ]
    return (
        lookup_join(arrivals, high_water_marks, keys).groupBy(delivery_col).agg(*counts)
    )
