from dataclasses import replace

import pytest

from brookmill.operators.merge import AmbiguousMergeError, Merge, merge, merge_into
from brookmill.operators.partition_upsert import upsert_partitions
from tests.compare import assert_rows
from tests.helpers import failing_writes_to

SCHEMA = "id INT, name STRING, level INT"
GUARDED_MERGE = Merge(["id"], guard="target.name IS NOT NULL")


def test_guarded_merge_follows_sql_semantics(frame):
    target = [
        (1, "", 10),
        (1, None, 11),
        (2, None, 10),
        (3, "a", 10),
        (4, "a", 10),
        (None, "a", 10),
    ]
    source = [
        (1, "b", 20),
        (2, "b", 20),
        (2, "c", 21),
        (3, None, None),
        (5, "b", 20),
        (5, "b", 20),
        (None, "b", 20),
    ]
    assert_rows(
        merge(frame(SCHEMA, target), frame(SCHEMA, source), GUARDED_MERGE),
        [
            (1, "b", 20, "update"),
            (1, None, 11, "keep"),
            (2, None, 10, "keep"),
            (3, None, None, "update"),
            (4, "a", 10, "keep"),
            (None, "a", 10, "keep"),
            *[(5, "b", 20, "insert")] * 2,
            (None, "b", 20, "insert"),
        ],
    )


def test_assignments_accept_columns_or_expressions(frame):
    target_df = frame(SCHEMA, [(1, "a", 10)])
    source_df = frame(SCHEMA, [(1, "b", 20), (2, "c", 30)])
    spec = replace(
        GUARDED_MERGE,
        update={"level": "target.level + source.level"},
        insert=["id", "level"],
    )
    assert_rows(
        merge(target_df, source_df, spec),
        [(1, "a", 30, "update"), (2, None, 30, "insert")],
    )
    with pytest.raises(ValueError, match="no column height"):
        merge(target_df, source_df, replace(GUARDED_MERGE, update=["height"]))


def test_hot_keys_on_both_sides_merge_correctly(frame, as_if_large):
    target = [(1, "a" if n % 2 else None, n) for n in range(200)]
    source = [(key, "b", n) for n in range(200) for key in (1, 2, None)]
    merged_df = merge(
        frame(SCHEMA, target),
        frame(SCHEMA, source),
        replace(GUARDED_MERGE, newest_by=["level"]),
    )
    expected = [(1, "b", 199) if name else (1, None, n) for _, name, n in target]
    assert_rows(
        merged_df.select("id", "name", "level"),
        [*expected, (2, "b", 199), *[(None, "b", n) for n in range(200)]],
    )


def test_ambiguous_merge_fails_atomically(warehouse, frame):
    table = warehouse.table("devices")
    table.create_as(frame(SCHEMA, [(1, "a", 10), (1, "b", 10), (1, None, 10)]))
    with pytest.raises(AmbiguousMergeError) as exc_info:
        merge_into(
            table, frame(SCHEMA, [*[(1, "c", 1)] * 3, (2, "new", 1)]), GUARDED_MERGE
        )
    assert_rows(exc_info.value.conflicts, [(1, 3, 2)])
    assert table.read().count() == 3 and table.history().count() == 1


@pytest.mark.parametrize(
    ("stored", "offered", "counts"),
    [(2, 3, (1, 2, 3)), (0, 2, (2, 0, 2)), (2, 0, (0, 0, 2)), (0, 0, (0, 0, 0))],
)
def test_merge_records_row_counts(warehouse, frame, stored, offered, counts):
    table = warehouse.keyed_table("devices", ["id"])
    table.replace(frame(SCHEMA, [(n, "a", 0) for n in range(stored)]))
    version = merge_into(
        table, frame(SCHEMA, [(n, "b", 1) for n in range(offered)]), GUARDED_MERGE
    )
    assert (version.rows_inserted, version.rows_updated, version.table_rows) == counts


def test_empty_merge_leaves_keyed_table_unchanged(warehouse, frame, as_if_large):
    table = warehouse.keyed_table("devices", ["id"])
    rows = [(n, "a", 0) for n in range(30)]
    table.replace(frame(SCHEMA, rows))
    for _ in range(2):
        version = merge_into(table, frame(SCHEMA, []), GUARDED_MERGE)
        assert (version.rows_inserted, version.rows_updated, version.table_rows) == (
            0,
            0,
            30,
        )
    assert_rows(table.read(), rows)


def test_partition_upsert_moves_rows_and_skips_unaffected_partitions(
    warehouse, frame, spark
):
    schema = "id INT, sent INT, month STRING"
    table = warehouse.partitioned_table("orders", "month")
    upsert_partitions(
        table,
        frame(schema, [(1, 1, "jan"), (2, 1, "feb"), (3, 5, "mar"), (4, None, "apr")]),
        ["id"],
        ["sent"],
    )
    march_folders = table.current.folders["mar"]
    updates = frame(
        schema,
        [(1, 2, "feb"), (3, 4, "jan"), (4, 0, "apr"), (5, 1, "jun"), (5, 2, "may")],
    )

    with failing_writes_to("orders"):
        upsert_partitions(table, updates, ["id"], ["sent"])
    assert sorted(upsert_partitions(table, updates, ["id"], ["sent"])) == [
        "apr",
        "feb",
        "jan",
        "may",
    ]
    assert (
        table.current.rows_inserted,
        table.current.rows_updated,
        table.row_count,
    ) == (1, 2, 5)
    assert upsert_partitions(table, updates, ["id"], ["sent"]) == []
    assert_rows(
        spark.table(table.full_name),
        [(1, 2, "feb"), (2, 1, "feb"), (3, 5, "mar"), (4, 0, "apr"), (5, 2, "may")],
    )
    assert (
        table.current.folders["mar"] == march_folders
        and "jan" not in table.current.folders
    )
