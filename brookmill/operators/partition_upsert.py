"""Upsert into a large partitioned table where an update may move a row to another partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from brookmill.operators.picking import greatest_per_key
from brookmill.session import materialize
from brookmill.sqltext import join_quoted_names, quote, quote_all
from brookmill.tables import PartitionedTable


def upsert_partitions(
    table: PartitionedTable,
    source_df: DataFrame,
    keys: Sequence[str],
    order_columns: Sequence[str],
) -> list[str]:
    """Upsert `source_df`, keeping the latest row per key by `order_columns`, and return the rewritten partitions.

    Existing rows are located using only the key and order columns. Only partitions that gain or lose a row are
    rewritten, and they are committed atomically, so reruns and interrupted runs are safe. Keys must not be null.
    """
    keys = list(keys)
    latest_df = greatest_per_key(source_df, keys, order_columns)
    with table.writing():
        if not table.exists:
            return list(table.replace(latest_df, operation="CREATE").folders)

        sort_key_sql = f"struct({join_quoted_names(order_columns)})"
        partition_sql = quote(table.partition_column)
        target_df = table.read().selectExpr(
            *quote_all(keys),
            f"{sort_key_sql} AS __stored_rank",
            f"{partition_sql} AS __stored_in",
        )
        matched_df = target_df.join(latest_df.select(*keys), keys, "left_semi")
        observation = Observation()
        upserts_df = materialize(
            latest_df.join(matched_df, keys, "left")
            .filter(f"__stored_rank IS NULL OR {sort_key_sql} > __stored_rank")
            .observe(
                observation,
                F.expr("count_if(__stored_rank IS NULL) AS rows_inserted"),
                F.expr("count(__stored_rank) AS rows_updated"),
            )
        )
        affected_partitions_sql = f"explode(array({partition_sql}, IF(__stored_rank IS NULL, {partition_sql}, __stored_in))) AS {partition_sql}"
        affected_partitions = table.partitions_of(
            upserts_df.selectExpr(affected_partitions_sql)
        )
        if affected_partitions:
            unchanged_df = table.read_partitions(affected_partitions).join(
                upserts_df.select(*keys), keys, "left_anti"
            )
            merged_df = unchanged_df.unionByName(
                upserts_df.drop("__stored_rank", "__stored_in")
            )
            table.replace_partitions(
                merged_df, affected_partitions, counts=lambda: observation.get
            )
        return affected_partitions
