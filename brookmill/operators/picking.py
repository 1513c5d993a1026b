"""Select one row or the top k rows per key. Rows are reduced map-side first, so hot keys do not cause skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from brookmill.sqltext import join_quoted_names, quote

_SELECTED_ROW_COLUMN = "__pick"


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key by `order_columns`. Nulls sort first; other columns break ties in order."""
    return _select_row_per_key(df, keys, order_columns, "max", nulls_last=False)


def least_per_key(
    df: DataFrame, keys: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Return the smallest row per key by `order_columns`. Nulls sort last; other columns break ties in order."""
    return _select_row_per_key(df, keys, order_columns, "min", nulls_last=True)


def top_per_group(
    df: DataFrame,
    group_columns: Sequence[str],
    order_sql: str,
    k: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the top `k` rows per group sorted by `order_sql`, with a 1-based row number in `rank_column`.

    Spark also applies the limit before the shuffle, so each task shuffles at most `k` rows per group.
    """
    row_number_sql = f"row_number() OVER (PARTITION BY {join_quoted_names(group_columns)} ORDER BY {order_sql}) AS {quote(rank_column)}"
    return df.selectExpr("*", row_number_sql).filter(f"{quote(rank_column)} <= {k}")


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_columns: Sequence[str],
    agg_function: str,
    nulls_last: bool,
) -> DataFrame:
    value_columns = [
        name
        for name in dict.fromkeys([*order_columns, *df.columns])
        if name not in keys
    ]
    if not value_columns:
        return df.distinct()

    def build_sort_key_sql(columns: Sequence[str]) -> str:
        fields = []
        for index, name in enumerate(columns):
            if nulls_last:
                fields.append(f"{quote(name)} IS NULL AS __null_{index}")
            fields.append(quote(name))
        return f"struct({', '.join(fields)})"

    comparable_columns = [
        name for name in value_columns if _is_comparable(df.schema[name].dataType)
    ]
    if comparable_columns == value_columns:
        agg_sql = f"{agg_function}({build_sort_key_sql(value_columns)})"
    else:
        agg_sql = f"{agg_function}_by(struct({join_quoted_names(value_columns)}), {build_sort_key_sql(comparable_columns)})"
    selected_df = df.groupBy(*[F.expr(quote(key)) for key in keys]).agg(
        F.expr(f"{agg_sql} AS {_SELECTED_ROW_COLUMN}")
    )
    return selected_df.selectExpr(
        *[
            quote(name) if name in keys else f"{_SELECTED_ROW_COLUMN}.{quote(name)}"
            for name in df.columns
        ]
    )


def _is_comparable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_comparable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_comparable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)
