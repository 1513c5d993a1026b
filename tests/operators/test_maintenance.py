import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from urllib.parse import unquote

import pytest

from brookmill.operators.describe import describe_columns, profile_table
from brookmill.operators.expiry import (
    expire,
    expire_tables,
    list_expired_files,
    classify_files,
    build_retention_report,
)
from brookmill.operators.layout import FILE_NUMBER, cluster, compact, get_file_totals
from brookmill.tables import TableError
from tests.compare import assert_rows, mean_file_range_coverage, rows_of
from tests.helpers import failing_writes_to, local_path

START_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def read_rows_by_file(table):
    rows_by_file = defaultdict(list)
    for *row, file_name in rows_of(table.read().select("*", "_metadata.file_name")):
        rows_by_file[file_name].append(row)
    return [rows_by_file[file_name] for file_name in sorted(rows_by_file)]


def test_compaction_preserves_rows_and_meets_target_file_size(warehouse, spark):
    table = warehouse.table("numbers")
    df = spark.range(0, 600, numPartitions=12).selectExpr("id % 500 AS n")
    table.create_as(df)
    totals_before = get_file_totals(table)
    with failing_writes_to("numbers"):
        compact(table)
    assert get_file_totals(table) == totals_before and totals_before.file_count == 12

    compact(table, target_file_bytes=totals_before.size_bytes // 3 + 1)
    assert get_file_totals(table).file_count == 3
    version = compact(table)
    assert (
        version.operation,
        version.rows_inserted,
        get_file_totals(table).file_count,
    ) == ("OPTIMIZE", 0, 1)
    assert_rows(table.read(), rows_of(df))


def test_compaction_rewrites_only_small_files(warehouse, spark):
    table = warehouse.table("numbers")
    table.create_as(spark.range(50_000, numPartitions=1))
    for row_count in (1, 2):
        table.append(spark.range(row_count, numPartitions=1))
    large_folder = table.live_folders[0]
    compact(table, target_file_bytes=100_000)
    folders_after = table.live_folders
    assert (
        len(folders_after) == 2
        and large_folder in folders_after
        and get_file_totals(table).file_count == 2
    )
    compact(table, target_file_bytes=100_000)
    assert (
        table.live_folders == folders_after
        and spark.table(table.full_name).count() == table.row_count == 50_003
    )


def test_clustering_rewrites_only_partitions_modified_since_last_run(warehouse, spark):
    table = warehouse.partitioned_table("orders", "month")
    df = spark.range(3_000).selectExpr(
        "id * 37 % 1000 n", "IF(id < 2900, 'jan', IF(id < 2950, 'feb', NULL)) month"
    )
    table.append(df)
    cluster(table, ["n"])
    folders_before = table.folders
    table.append(df.filter("month = 'jan'"))
    with failing_writes_to("orders"):
        cluster(table, ["n"])
    cluster(table, ["n"], target_file_bytes=5_000)

    assert [
        month
        for month in table.folders
        if table.folders[month] != folders_before[month]
    ] == ["jan"]
    january_files = [file for file in read_rows_by_file(table) if file[0][1] == "jan"]
    assert len(january_files) > 1 and sum(january_files, []) == sorted(
        sum(january_files, [])
    )
    assert spark.table(table.full_name).count() == table.row_count == 5_900
    clustered_folders = table.folders
    assert compact(table).folders == cluster(table, ["n"]).folders == clustered_folders


def test_clustering_sorts_at_most_one_file_per_task(warehouse, spark):
    table = warehouse.partitioned_table("orders", "month")
    df = spark.range(1_200).selectExpr(
        "id * 37 % 1000 AS n", "'2024-' || nullif(id % 12, 0) AS month"
    )
    table.append(df)
    cluster(table, ["n"])
    assert (
        table.read().selectExpr(FILE_NUMBER).distinct().count()
        == get_file_totals(table).file_count
        == 12
    )
    assert all(
        file == sorted(file, key=lambda row: row[0])
        for file in read_rows_by_file(table)
    )
    assert_rows(table.read(), rows_of(df))


def test_clustering_by_one_column_produces_consecutive_ranges(warehouse, spark):
    table = warehouse.table("numbers")
    table.create_as(spark.range(1_000).selectExpr("id * 37 % 200 AS n"))
    cluster(table, ["n"], min_files=5)
    files = read_rows_by_file(table)
    assert len(files) == 5 and all(
        max(prev_file) <= min(next_file) for prev_file, next_file in pairwise(files)
    )


@pytest.mark.parametrize("copies", [0, 400])
def test_z_order_narrows_both_column_ranges_despite_outliers_and_duplicates(
    warehouse, frame, copies
):
    rng = random.Random(3)
    outliers = [None, 9_999_999.0, float("inf"), 0.0]
    rows = [
        (
            f"n{rng.random()}",
            outliers[n] if n < len(outliers) else rng.uniform(2_000, 5_000),
        )
        for n in range(600)
    ]
    rows += [("n0.5", 2_150.0)] * copies
    table = warehouse.table("staff")
    table.create_as(frame("name STRING, pay DOUBLE", rows))
    cluster(table, ["name", "pay"], min_files=16)

    files = read_rows_by_file(table)
    assert len(files) == 16 and max(map(len, files)) <= 2 * len(rows) / 16
    assert (
        mean_file_range_coverage(files, 0) < 0.6
        and mean_file_range_coverage(files, 1) < 0.6
    )
    assert_rows(table.read(), rows)


def test_maintenance_handles_empty_table(warehouse):
    table = warehouse.table("nothing").create("a INT, b INT")
    compact(table)
    cluster(table, ["a", "b"])
    assert table.read().count() == 0 and expire(table).removed == []


def test_compaction_rejects_streaming_source_table(warehouse, spark):
    table = warehouse.table("bronze")
    table.append(spark.range(9))
    table.stream()
    with pytest.raises(TableError, match="stream follows"):
        compact(table)


@pytest.fixture
def versions(warehouse, spark):
    """Return a table whose versions 0 to 3 contain 1 to 4 rows and are committed one day apart."""
    table = warehouse.table("staff")
    for day in range(4):
        warehouse.clock = lambda day=day: START_TIME + timedelta(days=day)
        table.replace(spark.range(day + 1, numPartitions=1))
    return table


def test_retention_period_starts_when_version_is_superseded(versions):
    now = START_TIME + timedelta(days=4)
    retention = timedelta(hours=48)
    assert list_expired_files(versions, retention, now).count() == 1
    assert versions.read_version(0).count() == 1

    (removed_path,) = expire(versions, retention, now).removed
    assert not local_path(removed_path).exists()
    assert_rows(
        build_retention_report(versions, now),
        [(0, 1, 72, True), (1, 2, 48, False), (2, 3, 24, False), (3, 4, None, False)],
    )
    assert [versions.read_version(version).count() for version in (1, 2, 3)] == [
        2,
        3,
        4,
    ]

    assert len(expire(versions, timedelta(0), now + timedelta(days=999)).removed) == 2
    assert versions.read().count() == 4


def test_expired_files_from_previous_runs_are_reported_but_not_deleted(
    versions, reopen
):
    reopened_warehouse = reopen()
    result = expire(reopened_warehouse.open("staff"), timedelta(0))
    assert (
        result.removed == []
        and result.left.filter("startswith(reason, 'not permitted')").count() == 3
    )

    for _ in range(2):
        report = expire_tables(
            reopened_warehouse, timedelta(hours=48), START_TIME + timedelta(days=4)
        )
        metrics = report.selectExpr(
            "table_name", "state", "row_count", "bytes_left / bytes_before"
        )
        assert_rows(
            metrics,
            [
                ("staff", "expired", 1, 1.0),
                ("staff", "retained", 5, 1.0),
                ("staff", "live", 4, 1.0),
            ],
        )
    ((_, path, size, _),) = rows_of(
        reopened_warehouse.open("expired_files_left").read()
    )
    assert (
        local_path(unquote(path)).stat().st_size == size
        and versions.read_version(0).count() == 1
    )


def test_expire_tables_deletes_expired_files_from_current_run(versions):
    report = expire_tables(
        versions.warehouse, timedelta(0), START_TIME + timedelta(days=4)
    )
    metrics = report.selectExpr(
        "state", "row_count", "bytes_before > 0", "bytes_left > 0"
    )
    assert_rows(
        metrics,
        [
            ("expired", 6, True, False),
            ("retained", 0, False, False),
            ("live", 4, True, True),
        ],
    )
    assert_rows(classify_files(versions).select("state"), [("live",)])


def test_files_from_failed_write_are_reported_as_unpublished(versions, spark):
    with failing_writes_to("staff"):
        versions.replace(spark.range(7, numPartitions=1))
    versions.replace(spark.range(8))
    ((folder,),) = rows_of(
        classify_files(versions).filter("state = 'unpublished'").select("folder")
    )
    assert spark.read.parquet(f"{versions.location}/{folder}").count() == 7


def test_expiry_preserves_live_partitions(warehouse, frame):
    table = warehouse.partitioned_table("orders", "month")
    table.replace(frame("id INT, month STRING", [(1, "jan"), (2, "feb")]))
    table.replace_partitions(frame("id INT, month STRING", [(3, "feb")]), ["feb"])
    assert len(expire(table, timedelta(0)).removed) == 1
    assert_rows(table.read(), [(1, "jan"), (3, "feb")])


def test_profiling_requires_only_table_name(warehouse, frame, spark):
    table = warehouse.table("orders").create(
        "id BIGINT, `odd name` ARRAY<STRUCT<a: INT>>"
    )
    assert_rows(
        profile_table(spark, table.full_name).select(
            "null_count", "row_count", "file_count"
        ),
        [(0, 0, 0)] * 2,
    )
    table.insert(
        frame(
            "id BIGINT, items ARRAY<STRUCT<a: INT>>",
            [(1, []), (None, None), (None, [None])],
        )
    )
    table_stats = (3, *get_file_totals(table), table.live_folders[0])
    columns = [("id", 1, "bigint"), ("odd name", 2, "array<struct<a:int>>")]
    assert_rows(
        profile_table(spark, table.full_name),
        [(*columns[0], 2, *table_stats), (*columns[1], 1, *table_stats)],
    )
    assert_rows(
        describe_columns(spark, table.full_name),
        [(*column, table.live_folders[0]) for column in columns],
    )
