"""Compact and cluster a table's files to speed up reads without changing its data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.operators.ranges import (
    compute_range_boundaries,
    range_index_sql,
    sample_points,
)
from brookmill.sources.files import SOURCE_FILE_COLUMN
from brookmill.sources.inventory import list_data_files
from brookmill.sqltext import literal, quote, quote_all
from brookmill.tables import KeyedTable, PartitionedTable, StoredTable, Version
from brookmill.tables.base import OPEN
from brookmill.tables.partitioned import PARTITION_COLUMN

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Spark names each file after the task that wrote it: part-00000-..., part-00001-... and so on.
FILE_NUMBER = "CAST(split_part(_metadata.file_name, '-', 2) AS INT) + 1"
# SQL expressions that extract the write folder and the partition, if any, from a data file's path.
WRITTEN_FOLDER = rf"regexp_extract({SOURCE_FILE_COLUMN}, r'.*/(data/v\d+_\w+)/')"
FILE_PARTITION = (
    rf"regexp_extract({SOURCE_FILE_COLUMN}, r'/{PARTITION_COLUMN}=([^/]+)/[^/]+\z')"
)

_LAST_MAINTENANCE_KEY = "last_upkeep"
# Extra rank bits per column beyond what the file count requires, so that each file spans many Z-order cells.
_EXTRA_RANK_BITS = 3
_MAX_RANK_BITS = 12


class FileTotals(NamedTuple):
    file_count: int
    size_bytes: int

    def are_small(self, target_file_bytes: int) -> bool:
        return 2 * self.size_bytes < self.file_count * target_file_bytes

    def files_needed(self, target_file_bytes: int) -> int:
        return math.ceil(self.size_bytes / target_file_bytes)


def list_live_files(table: StoredTable) -> DataFrame:
    """Return the `source_file` and `size_bytes` of a table's live data files."""
    return list_data_files(table.spark, table.live_folders)


def get_file_totals(table: StoredTable) -> FileTotals:
    """Return the count and total size of a table's live data files."""
    return FileTotals(
        *list_live_files(table)
        .selectExpr("count(1)", "coalesce(sum(size_bytes), 0)")
        .first()
    )


def compact(table: StoredTable, target_file_bytes: int = TARGET_FILE_BYTES) -> Version:
    """Compact small files into fewer files of about `target_file_bytes` each.

    Skips folders whose files are already large and partitions that have not been written to since the last
    maintenance run. A keyed table with upserts is fully rewritten to drop the superseded rows.
    """
    with table.writing():
        if isinstance(table, PartitionedTable):
            return _rewrite_partitions(table, [], target_file_bytes, min_files=1)
        totals_by_folder = _aggregate_file_totals(
            list_live_files(table), WRITTEN_FOLDER
        )
        candidates = {
            name: totals_by_folder.get(folder, FileTotals(0, 0))
            for name, folder in table.folders.items()
        }
        has_unmerged_upserts = (
            isinstance(table, KeyedTable) and OPEN in candidates and not table.is_empty
        )
        if not has_unmerged_upserts:
            candidates = {
                name: folder_totals
                for name, folder_totals in candidates.items()
                if folder_totals.are_small(target_file_bytes)
            }
        totals = FileTotals(*map(sum, zip((0, 0), *candidates.values())))
        num_files = totals.files_needed(target_file_bytes)
        if num_files >= totals.file_count and not has_unmerged_upserts:
            return table.record("OPTIMIZE")
        return table.rewrite(
            candidates,
            (
                table.content()
                if has_unmerged_upserts
                else table.read_folders(candidates)
            ).coalesce(num_files),
        )


def cluster(
    table: StoredTable,
    columns: Sequence[str],
    target_file_bytes: int = TARGET_FILE_BYTES,
    min_files: int = 1,
) -> Version:
    """Compact a table and cluster it by `columns` in one write, so that filters on them can skip most files.

    A single column is range partitioned across files, and multiple columns are Z-ordered. Each table partition
    is clustered independently, and only if it has been written to since it was last clustered by these columns.
    """
    with table.writing():
        if isinstance(table, PartitionedTable):
            return _rewrite_partitions(
                table, list(columns), target_file_bytes, min_files
            )
        num_files = max(
            min_files, get_file_totals(table).files_needed(target_file_bytes)
        )
        return table.rewrite(
            table.folders, _repartition_for_write(table.content(), columns, num_files)
        )


def with_z_order(
    df: DataFrame, columns: Sequence[str], num_ranges: int, output_column: str
) -> DataFrame:
    """Add each row's Z-order value, with enough resolution to split the curve into `num_ranges` ranges.

    Interleaves the bits of each column's rank rather than its value, so outliers, skewed
    distributions and strings need no special handling. Nulls rank lowest.
    """
    rank_bits = min(
        math.ceil(math.log2(num_ranges) / len(columns)) + _EXTRA_RANK_BITS,
        _MAX_RANK_BITS,
        63 // len(columns),
    )
    rank_exprs, row_count = [], df.count()
    for index, column in enumerate(quote_all(columns)):
        point_sql = f"struct({column})"
        sample = sample_points(
            df.filter(f"{column} IS NOT NULL"), point_sql, row_count, 1 << rank_bits
        )
        rank_exprs.append(
            f"{range_index_sql(df, point_sql, compute_range_boundaries(sample, 1 << rank_bits))} AS __rank_{index}"
        )
    z_value_sql = " + ".join(
        f"shiftleft(CAST(getbit(__rank_{index}, {bit}) AS BIGINT), {bit * len(columns) + index})"
        for bit in range(rank_bits)
        for index in range(len(columns))
    )
    return df.selectExpr("*", *rank_exprs).selectExpr(
        *quote_all(df.columns), f"{z_value_sql} AS {quote(output_column)}"
    )


def _repartition_for_write(
    df: DataFrame, columns: Sequence[str], num_files: int
) -> DataFrame:
    """Return `df` with one Spark partition per output file, clustered by `columns` if any are given."""
    if not columns:
        return df.coalesce(num_files)
    if len(columns) == 1:
        keyed_df = df.selectExpr("*", f"{quote(columns[0])} AS __place")
    else:
        keyed_df = with_z_order(df, columns, num_files, "__place")
    # Break ties on the clustering key, even between exact duplicates, by row position in the stored files.
    sort_columns = ["__place", "__stored_at"]
    indexed_df = keyed_df.selectExpr(
        "*", "monotonically_increasing_id() AS __stored_at"
    )
    return (
        indexed_df.repartitionByRange(num_files, *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .drop(*sort_columns)
    )


def _rewrite_partitions(
    table: PartitionedTable, columns: list[str], target_file_bytes: int, min_files: int
) -> Version:
    """Rewrite partitions modified since the last maintenance run, or all of them if the clustering columns changed."""
    last_maintenance = table.mark(_LAST_MAINTENANCE_KEY)
    last_optimized_version = (
        last_maintenance["version"]
        if last_maintenance and columns in ([], last_maintenance["columns"])
        else -1
    )
    files_df = list_live_files(table).withColumn(
        PARTITION_COLUMN, F.expr(FILE_PARTITION)
    )
    modified_partitions_df = files_df.filter(
        rf"bigint(regexp_extract({WRITTEN_FOLDER}, r'v(\d+)')) > {last_optimized_version}"
    ).select(PARTITION_COLUMN)
    totals_by_partition = _aggregate_file_totals(
        files_df.join(modified_partitions_df.distinct(), PARTITION_COLUMN),
        PARTITION_COLUMN,
    )
    if not totals_by_partition:
        return table.record("OPTIMIZE")

    target_file_counts = {
        name: max(min_files, totals.files_needed(target_file_bytes))
        for name, totals in totals_by_partition.items()
    }
    partition_dfs = [
        _repartition_for_write(table.read_partitions([name]), columns, count)
        for name, count in target_file_counts.items()
        if count > 1
    ]
    if small_partitions := [
        name for name, count in target_file_counts.items() if count == 1
    ]:
        # Hash partitioning by name would give some tasks several files' worth of rows to sort and leave others idle.
        partition_id_sql = f"int(array_position(array({', '.join(map(literal, small_partitions))}), {table.partition_name})) - 1"
        partition_dfs.append(
            table.read_partitions(small_partitions).repartitionById(
                len(small_partitions), F.expr(partition_id_sql)
            )
        )
    output_df = reduce(DataFrame.union, partition_dfs).withColumn(
        PARTITION_COLUMN, F.expr(table.partition_name)
    )
    commit_metadata = {
        _LAST_MAINTENANCE_KEY: {
            "version": table.current.version + 1,
            "columns": columns,
        }
    }
    return table.rewrite(
        [*totals_by_partition, OPEN],
        output_df.sortWithinPartitions(PARTITION_COLUMN, *quote_all(columns)),
        commit_metadata,
    )


def _aggregate_file_totals(
    files_df: DataFrame, group_key_sql: str
) -> dict[str, FileTotals]:
    totals_df = files_df.groupBy(F.expr(group_key_sql)).agg(
        F.expr("count(1)"), F.expr("sum(size_bytes)")
    )
    return {name: FileTotals(*totals) for name, *totals in totals_df.collect()}
