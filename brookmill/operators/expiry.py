"""Reclaim storage from superseded table versions that are past their retention period.

The library deletes only folders that it wrote in the current run, and never relies on stored metadata for ownership.
Expired files from earlier runs are reported instead, for the storage owner to delete.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.operators.layout import FILE_PARTITION, WRITTEN_FOLDER
from brookmill.session import create_empty_df, materialize, create_small_df
from brookmill.sources.files import SOURCE_FILE_COLUMN, FileFormat
from brookmill.sources.inventory import list_data_files
from brookmill.sqltext import literal
from brookmill.tables import StoredTable, Warehouse
from brookmill.tables.partitioned import PARTITION_COLUMN

logger = logging.getLogger(__name__)

DEFAULT_RETENTION = timedelta(hours=168)
REMAINING_FILES_TABLE = "expired_files_left"

_MICROSECOND = timedelta(microseconds=1)
_REMAINING_FILES_SCHEMA = (
    f"{SOURCE_FILE_COLUMN} STRING, size_bytes BIGINT, reason STRING"
)
_REPORT_SCHEMA = "table_name STRING, state STRING, row_count BIGINT, bytes_before BIGINT, bytes_left BIGINT"


@dataclass(frozen=True)
class ExpiryResult:
    """Deleted folders (`removed`) and remaining expired files (`left`, with `source_file`, `size_bytes`, `reason`)."""

    removed: list[str]
    left: DataFrame


def get_version_ages(table: StoredTable, now: datetime | None = None) -> DataFrame:
    """Return the history with `superseded_micros`, the time since each version was superseded (null if live)."""
    history_df = table.history()
    successors_df = history_df.selectExpr(
        "version - 1 AS version", "written_at AS superseded_at"
    )
    now_micros = F.unix_micros(F.lit(now or table.warehouse.clock()))
    return history_df.join(successors_df, "version", "left").withColumn(
        "superseded_micros", now_micros - F.expr("unix_micros(superseded_at)")
    )


def classify_files(
    table: StoredTable,
    retention: timedelta = DEFAULT_RETENTION,
    now: datetime | None = None,
) -> DataFrame:
    """Return every data file in storage with its `source_file`, `size_bytes`, `folder` and `state`.

    The state is `live`, `retained`, `expired`, or `unpublished` for an aborted or in-progress write.
    Retention is measured from when a folder was superseded, regardless of file age, so a reader that started
    on the live version always has the full retention period to finish.
    """
    if retention < timedelta(0):
        raise ValueError("The retention cannot be negative.")
    age_sql = "max_by(superseded_micros, version)"
    state_sql = f"IF({age_sql} IS NULL, 'live', IF({age_sql} > {retention // _MICROSECOND}, 'expired', 'retained')) AS state"
    version_folders_df = get_version_ages(table, now).selectExpr(
        "*", "explode(map_values(folders)) AS folder"
    )
    return (
        _with_candidate_folders(table)
        .join(
            version_folders_df.groupBy("folder").agg(F.expr(state_sql)),
            "folder",
            "left",
        )
        .groupBy(SOURCE_FILE_COLUMN, "size_bytes")
        .agg(
            F.expr("nvl(max_by(folder, state), min(folder)) AS folder"),
            F.expr("nvl(max(state), 'unpublished') AS state"),
        )
    )


def list_expired_files(
    table: StoredTable,
    retention: timedelta = DEFAULT_RETENTION,
    now: datetime | None = None,
) -> DataFrame:
    """List the expired data files and their sizes without deleting them."""
    return (
        classify_files(table, retention, now).filter("state = 'expired'").drop("state")
    )


def expire(
    table: StoredTable,
    retention: timedelta = DEFAULT_RETENTION,
    now: datetime | None = None,
) -> ExpiryResult:
    """Delete the expired folders written by this run. Live and retained versions are never deleted."""
    now = now or table.warehouse.clock()
    if (
        timedelta(0)
        <= now - datetime.fromisoformat(table.version(0).written_at)
        <= retention
    ):
        return ExpiryResult([], create_empty_df(table.spark, _REMAINING_FILES_SCHEMA))
    return _delete_expired_folders(
        table, materialize(list_expired_files(table, retention, now))
    )


def expire_tables(
    warehouse: Warehouse,
    retention: timedelta = DEFAULT_RETENTION,
    now: datetime | None = None,
) -> DataFrame:
    """Run expiry on every table under the warehouse root and record undeleted expired files in `expired_files_left`.

    Returns `row_count` and the size before (`bytes_before`) and after (`bytes_left`) per `table_name` and `state`.
    """
    spark = warehouse.spark
    now = now or warehouse.clock()
    report_dfs = [create_empty_df(spark, _REPORT_SCHEMA)]
    remaining_dfs = [
        create_empty_df(spark, f"table_name STRING, {_REMAINING_FILES_SCHEMA}")
    ]
    for table in map(
        warehouse.open, sorted({*warehouse.table_names()} - {REMAINING_FILES_TABLE})
    ):
        table_name_sql = literal(table.name)
        data_df = FileFormat("parquet", schema="__no_column INT").read(
            spark, [f"{table.location}/data"]
        )
        row_counts_df = classify_files(table, retention, now).join(
            data_df.groupBy(SOURCE_FILE_COLUMN).count(), SOURCE_FILE_COLUMN, "left"
        )
        files_df = materialize(row_counts_df.filter("state <> 'unpublished'"))
        remaining_dfs.append(
            _delete_expired_folders(
                table, files_df.filter("state = 'expired'")
            ).left.selectExpr(table_name_sql, "*")
        )
        report_dfs += [
            spark.sql(
                f"SELECT {table_name_sql}, explode(array('live', 'retained', 'expired')), 0, 0, 0"
            ),
            files_df.selectExpr(
                table_name_sql,
                "state",
                "count",
                "size_bytes",
                "IF(state = 'expired', 0, size_bytes)",
            ),
            remaining_dfs[-1].selectExpr(
                table_name_sql, "'expired'", "0", "0", "size_bytes"
            ),
        ]
    warehouse.table(
        REMAINING_FILES_TABLE, "Expired files that the last expiry left"
    ).replace(reduce(DataFrame.union, remaining_dfs))
    return (
        reduce(DataFrame.union, report_dfs)
        .groupBy("table_name", "state")
        .sum()
        .toDF(*report_dfs[0].columns)
    )


def build_retention_report(
    table: StoredTable, now: datetime | None = None
) -> DataFrame:
    """Report each `version` with its `row_count`, whole `superseded_hours` and whether its data was `removed`."""
    existing_folders_df = (
        _with_candidate_folders(table)
        .selectExpr("folder", "true AS present")
        .distinct()
    )
    return (
        get_version_ages(table, now)
        .selectExpr(
            "version",
            "table_rows AS row_count",
            f"superseded_micros DIV {timedelta(hours=1) // _MICROSECOND} AS superseded_hours",
            "explode(map_values(folders)) AS folder",
        )
        .join(existing_folders_df, "folder", "left")
        .groupBy("version", "row_count", "superseded_hours")
        .agg(
            F.expr(
                "bool_or(present IS NULL AND superseded_hours IS NOT NULL AND NOT row_count <=> 0) AS removed"
            )
        )
    )


def _with_candidate_folders(table: StoredTable) -> DataFrame:
    """Pair each data file with each `folder` the history may record it under: its write or partition folder."""
    folders_sql = f"array({WRITTEN_FOLDER}, {WRITTEN_FOLDER} || '/{PARTITION_COLUMN}=' || {FILE_PARTITION})"
    return list_data_files(table.spark, [f"{table.location}/data"]).selectExpr(
        "*", f"explode({folders_sql}) AS folder"
    )


def _delete_expired_folders(table: StoredTable, expired_df: DataFrame) -> ExpiryResult:
    attempts = []
    for (folder,) in expired_df.select("folder").distinct().toLocalIterator():
        if table.storage.owns(path := f"{table.location}/{folder}"):
            table.storage.remove_own(path)
            attempts.append({"folder": folder, "gone": not table.storage.exists(path)})
    removed_paths = sorted(
        f"{table.location}/{attempt['folder']}"
        for attempt in attempts
        if attempt["gone"]
    )
    logger.info("%s: %d expired folders were removed", table.name, len(removed_paths))
    reason_sql = "IF(gone IS NULL, 'not permitted: written by another run', 'removal failed') AS reason"
    status_df = expired_df.join(
        create_small_df(table.spark, attempts, "folder STRING, gone BOOLEAN"),
        "folder",
        "left",
    )
    return ExpiryResult(
        removed_paths,
        status_df.filter("NOT gone <=> true").selectExpr(
            SOURCE_FILE_COLUMN, "size_bytes", reason_sql
        ),
    )
