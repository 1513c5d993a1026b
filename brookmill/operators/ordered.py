"""Order-dependent operations that avoid shuffling an entire hot key or table to a single task."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate, groupby

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.operators.ranges import (
    compute_range_boundaries,
    range_index_sql,
    sample_points,
)
from brookmill.session import materialize
from brookmill.skew import find_hot_keys, salt_expr
from brookmill.sqltext import join_quoted_names, quote, quote_all

# monotonically_increasing_id() stores the row offset in this many low bits, and the partition ID in the bits above.
_POSITION_BITS = 33


class SkewAwareWindow:
    """Lag and lead over a window partitioned by `keys` and sorted by `order`.

    Each hot key is range partitioned into slices that run as separate window partitions.
    Boundaries are sampled from `like`, which only needs a similar distribution to the input, such as its raw source.
    """

    def __init__(self, like: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys, self._order = list(keys), list(order)
        self._hot = find_hot_keys(like, keys)
        self._slice = self._slice_number(like) if self._hot else None

    def with_previous(
        self, df: DataFrame, value_sql: str, output_column: str
    ) -> DataFrame:
        """Add `output_column` with the previous non-null value of `value_sql` within the key."""
        return self._with_neighbour(df, value_sql, output_column, ascending=True)

    def with_next(self, df: DataFrame, value_sql: str, output_column: str) -> DataFrame:
        """Add `output_column` with the next non-null value of `value_sql` within the key."""
        return self._with_neighbour(df, value_sql, output_column, ascending=False)

    def _with_neighbour(
        self, df: DataFrame, value_sql: str, output_column: str, ascending: bool
    ) -> DataFrame:
        order_sql = ", ".join(
            f"{column} {'ASC' if ascending else 'DESC'}"
            for column in quote_all(self._order)
        )

        def build_lag_sql(partition_columns: Sequence[str]) -> str:
            return f"lag({value_sql}) IGNORE NULLS OVER (PARTITION BY {join_quoted_names(partition_columns)} ORDER BY {order_sql})"

        if not self._hot:
            return df.selectExpr(
                "*", f"{build_lag_sql(self._keys)} AS {quote(output_column)}"
            )

        slice_keys = [*self._keys, "__slice"]
        sliced_df = df.selectExpr(
            "*", f"{self._slice} * {1 if ascending else -1} AS __slice"
        )
        carryover_df = F.broadcast(
            self._inherited_values(sliced_df, value_sql, ascending)
        )
        join_conditions = [
            F.expr(f"{column} <=> __of_{index}")
            for index, column in enumerate(quote_all(slice_keys))
        ]
        return (
            sliced_df.selectExpr("*", f"{build_lag_sql(slice_keys)} AS __near")
            .join(carryover_df, join_conditions, "left")
            .selectExpr(
                *quote_all(df.columns),
                f"coalesce(__near, __inherited) AS {quote(output_column)}",
            )
        )

    def _slice_number(self, like: DataFrame) -> str:
        """Build SQL for the slice index: consecutive in sort order within a hot key, and 0 for other keys."""
        hot_keys = self._hot
        point_sql = f"struct({hot_keys.key_hash} AS __key_hash, {join_quoted_names(self._order)})"
        sample = sample_points(
            like.filter(hot_keys.is_hot),
            point_sql,
            sum(hot_keys.rows.values()),
            sum(hot_keys.pieces.values()),
        )
        boundaries = [
            boundary
            for key_hash, points in groupby(
                sample, lambda point_json: json.loads(point_json)["__key_hash"]
            )
            for boundary in compute_range_boundaries(
                list(points), hot_keys.pieces[key_hash]
            )
        ]
        return (
            f"IF({hot_keys.is_hot}, {range_index_sql(like, point_sql, boundaries)}, 0)"
        )

    def _inherited_values(
        self, sliced_df: DataFrame, value_sql: str, ascending: bool
    ) -> DataFrame:
        """Return the last non-null value carried into each slice from the preceding slices.

        There are at most two rows per hot key slice and the slice count is capped, so this is safe to broadcast.
        """
        last_value_sql = f"{'max_by' if ascending else 'min_by'}({value_sql}, struct({join_quoted_names(self._order)}))"
        next_non_null_slice_sql = f"lead(__slice) OVER (PARTITION BY {join_quoted_names(self._keys)} ORDER BY __slice)"
        return (
            sliced_df.filter(f"{self._hot.is_hot} AND {value_sql} IS NOT NULL")
            .groupBy(*quote_all(self._keys), "__slice")
            .agg(F.expr(f"{last_value_sql} AS __inherited"))
            .selectExpr(
                "*",
                f"coalesce({next_non_null_slice_sql}, __slice + {self._hot.piece_count}) AS __until",
            )
            .selectExpr(
                *[
                    f"{key} AS __of_{index}"
                    for index, key in enumerate(quote_all(self._keys))
                ],
                f"explode(sequence(__slice + 1, __until)) AS __of_{len(self._keys)}",
                "__inherited",
            )
        )


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    valid_from_column: str,
) -> DataFrame:
    """Join each row to the latest version of its key with `valid_from_column` at or before `time_column`.

    The added columns are null if no version matches. `versions_df` must be unique on `keys` and `valid_from_column`.
    Both sides are unioned and sorted by time within each key, so a row never matches more than one version.
    """
    attribute_columns = [
        name for name in versions_df.columns if name not in (*keys, valid_from_column)
    ]
    passthrough_columns = [
        name for name in df.columns if name not in (*keys, time_column)
    ]
    not_null_sql = " AND ".join(
        f"{quote(name)} IS NOT NULL" for name in (*keys, valid_from_column)
    )
    changes_df = versions_df.filter(not_null_sql).selectExpr(
        *quote_all(keys),
        f"{quote(valid_from_column)} AS {quote(time_column)}",
        f"struct({join_quoted_names(attribute_columns)}) AS __version",
    )
    # Versions have a null tiebreaker and nulls sort first, so a version precedes rows with the same timestamp.
    probe_df = df.selectExpr(
        *quote_all([*keys, time_column, *passthrough_columns]),
        f"{salt_expr(df)} AS __tiebreak",
    )
    timeline_df = probe_df.unionByName(changes_df, allowMissingColumns=True)
    return (
        SkewAwareWindow(timeline_df, keys, [time_column, "__tiebreak"])
        .with_previous(timeline_df, "__version", "__in_force")
        .filter("__version IS NULL")
        .selectExpr(
            *quote_all(df.columns),
            *[f"__in_force.{quote(name)}" for name in attribute_columns],
        )
    )


def number_rows(df: DataFrame, order: Sequence[str], output_column: str) -> DataFrame:
    """Sort by `order`, ascending with nulls first, and prepend a 1-based row number as `output_column`.

    Range partitions are numbered in parallel and offset by the row counts of the preceding partitions.
    Ties are salted so that they also spread across partitions.
    """
    if df.isStreaming:
        raise AnalysisException(
            "A stream has no last row, so it cannot be sorted. Read its table in batch."
        )
    sorted_df = (
        df.selectExpr("*", f"{salt_expr(df)} AS __tiebreak")
        .orderBy(*order, "__tiebreak")
        .drop("__tiebreak")
    )
    indexed_df = materialize(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS __place")
    )

    partition_id_sql = f"CAST(shiftright(__place, {_POSITION_BITS}) AS INT)"
    partition_sizes = dict(
        indexed_df.groupBy(F.expr(partition_id_sql)).count().collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    row_number_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}] + __place % {1 << _POSITION_BITS}"
    return indexed_df.selectExpr(
        f"{row_number_sql} AS {quote(output_column)}", *quote_all(df.columns)
    )
