"""Range partitioning helpers that split sorted data into ranges of roughly equal size.

A point is a struct of sort key values. Range boundaries are serialized as JSON, which supports any sortable type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from brookmill.schemas import type_to_sql
from brookmill.sqltext import literal

SAMPLES_PER_RANGE = 32

_FULL_PRECISION_JSON_OPTIONS = """map('timestampFormat', "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", 'timeZone', 'UTC',
    'timestampNTZFormat', "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")"""


def point_to_json(point_sql: str) -> str:
    """Build SQL that serializes the struct expression `point_sql` to JSON without losing precision."""
    return f"to_json({point_sql}, {_FULL_PRECISION_JSON_OPTIONS})"


def point_type(df: DataFrame, point_sql: str) -> str:
    """Return the SQL type of `point_sql`, used as the schema when parsing its JSON."""
    return type_to_sql(df.selectExpr(point_sql).schema[0].dataType)


def sample_points(
    df: DataFrame, point_sql: str, row_count: int, num_ranges: int
) -> list[str]:
    """Return a sorted sample of `point_sql` as JSON, just large enough to split `row_count` rows into `num_ranges`."""
    sample_size = SAMPLES_PER_RANGE * num_ranges
    sample_df = df.selectExpr(f"{point_sql} AS point").sample(
        fraction=min(1.0, sample_size / max(row_count, 1)), seed=0
    )
    return [
        row[0]
        for row in sample_df.orderBy("point")
        .selectExpr(point_to_json("point"))
        .take(4 * sample_size)
    ]


def compute_range_boundaries(sample: Sequence[str], num_ranges: int) -> list[str]:
    """Return the boundaries that split a sorted sample into `num_ranges` equal ranges."""
    return (
        [sample[len(sample) * index // num_ranges] for index in range(1, num_ranges)]
        if sample
        else []
    )


def range_index_sql(df: DataFrame, point_sql: str, boundaries: Sequence[str]) -> str:
    """Build SQL that counts the `boundaries` at or below `point_sql` using binary search."""
    if not boundaries:
        return "0"
    array_type = literal(f"array<{point_type(df, point_sql)}>")
    sorted_boundaries_sql = f"sort_array(from_json({literal('[' + ','.join(boundaries) + ']')}, {array_type}))"
    strides_sql = ", ".join(
        str(1 << bit) for bit in reversed(range(len(boundaries).bit_length()))
    )
    search_step_sql = f"IF(get({sorted_boundaries_sql}, __below + __stride - 1) <= {point_sql}, __below + __stride, __below)"
    return (
        f"aggregate(array({strides_sql}), 0, (__below, __stride) -> {search_step_sql})"
    )
