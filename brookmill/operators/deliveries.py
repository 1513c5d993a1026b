"""Iterate over numbered deliveries (input batches) in order."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from brookmill.sqltext import quote


def iter_deliveries(
    df: DataFrame, delivery_col: str, page_size: int = 10_000
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each delivery ID and its rows in ascending order. Only the IDs are collected, using keyset pagination."""
    column, page_filter = quote(delivery_col), "true"
    while True:
        ids = [
            row[0]
            for row in df.filter(page_filter)
            .select(column)
            .distinct()
            .orderBy(column)
            .take(page_size)
        ]
        if not all(isinstance(delivery_id, int) for delivery_id in ids):
            raise ValueError(
                f"Column {delivery_col} must give every row one of the whole numbers."
            )
        for delivery_id in ids:
            yield delivery_id, df.filter(f"{column} = {delivery_id}")
        if len(ids) < page_size:
            return
        page_filter = f"{column} > {ids[-1]}"
