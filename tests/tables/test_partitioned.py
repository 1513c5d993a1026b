import pytest

from brookmill.tables import TableError
from tests.compare import assert_rows


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    warehouse, frame, spark
):
    table = warehouse.partitioned_table("orders", "shelf")
    table.replace(
        frame(
            "id INT, shelf STRING",
            [(1, "a/b, {c}%"), (2, "kept"), (3, None), (4, "emptied")],
        )
    )
    unchanged_folder = table.current.folders["kept"]
    replacement_df = frame(
        "id INT, shelf STRING", [(5, "a/b, {c}%"), (6, "new"), (7, None)]
    )
    table.replace_partitions(
        replacement_df, [*table.partitions_of(replacement_df), "emptied"]
    )

    expected = [(2, "kept"), (5, "a/b, {c}%"), (6, "new"), (7, None)]
    assert_rows(table.read(), expected)
    assert_rows(spark.table(table.full_name), expected)
    assert table.current.folders["kept"] == unchanged_folder and table.row_count == 4


def test_replace_partitions_rejects_rows_outside_listed_partitions(warehouse, frame):
    table = warehouse.partitioned_table("orders", "shelf")
    table.replace(frame("id INT, shelf STRING", [(1, "a"), (2, "b")]))
    with pytest.raises(TableError, match="would hide"):
        table.replace_partitions(frame("id INT, shelf STRING", [(3, "b")]), ["a"])
    assert_rows(table.read(), [(1, "a"), (2, "b")])


def test_next_rewrite_compacts_appended_rows_into_partitions(warehouse, frame, spark):
    table = warehouse.partitioned_table("orders", "shelf")
    table.replace(frame("id INT, shelf STRING", [(1, "a"), (2, "b")]))
    table.append(frame("id INT, shelf STRING", [(3, "a"), (4, "b"), (5, "c")]))
    assert_rows(table.read_partitions(["a"]), [(1, "a"), (3, "a")])
    table.replace_partitions(frame("id INT, shelf STRING", [(6, "a")]), ["a"])
    assert_rows(spark.table(table.full_name), [(6, "a"), (2, "b"), (4, "b"), (5, "c")])
    assert sorted(table.folders) == ["a", "b", "c"] and table.row_count == 4
