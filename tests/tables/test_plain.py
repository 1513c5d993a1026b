import pytest
from pyspark.errors import AnalysisException

from brookmill import Warehouse
from brookmill.operators.describe import get_table_details
from brookmill.tables import Table, TableError
from tests.compare import assert_rows, rows_of
from tests.helpers import failing_writes_to, local_path

SCHEMA = "id BIGINT, name STRING, pay DOUBLE"


@pytest.fixture
def staff(warehouse, spark):
    table = warehouse.table("staff", "Who's who").create(SCHEMA)
    table.insert(spark.sql("VALUES (1, 'Ann', 1800), (2, NULL, 2450.5)"))
    return table


STORED_ROWS = [(1, "Ann", 1800.0), (2, None, 2450.5)]


def test_insert_by_position_widens_numeric_types(staff, spark):
    assert_rows(staff.read(), STORED_ROWS)
    assert_rows(spark.table(staff.full_name), STORED_ROWS)
    assert get_table_details(spark, staff.full_name)["Comment"] == "Who's who"


def test_table_is_readable_by_unqualified_name(staff, spark):
    spark.catalog.setCurrentDatabase(staff.warehouse.database)
    try:
        assert_rows(spark.table("staff"), STORED_ROWS)
    finally:
        spark.catalog.setCurrentDatabase("default")


def test_insert_by_name_reorders_columns_and_fills_missing_with_null(staff, frame):
    staff.insert(frame("pay INT, id INT", [(5, 3)]), by_name=True)
    assert_rows(staff.read(), [*STORED_ROWS, (3, None, 5.0)])


@pytest.mark.parametrize(
    ("query", "by_name"),
    [
        ("VALUES (3, 'Bo', 1, 'surplus')", False),
        ("VALUES ('X3', 'Bo', 1)", False),
        ("SELECT 'X3' AS id", True),
        ("SELECT 3 AS id, 1 AS unknown", True),
    ],
)
def test_insert_with_schema_mismatch_raises_and_leaves_table_unchanged(
    staff, spark, query, by_name
):
    with pytest.raises((AnalysisException, TableError)):
        staff.insert(spark.sql(query), by_name=by_name)
    assert_rows(staff.read(), STORED_ROWS)
    assert staff.history().count() == 2


def test_create_as_is_noop_when_table_exists(warehouse, frame, spark, tmp_path):
    table = warehouse.table("devices", location=str(tmp_path / "else where"))
    assert table.create_as(frame("id INT", [(1,), (1,), (None,)]))
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in (tmp_path / "else where").rglob("*.parquet")
    }
    assert not table.create_as(frame("id INT, extra INT", [(9, 9)]))
    assert_rows(spark.table(table.full_name), [(1,), (1,), (None,)])
    assert mtimes and mtimes == {
        path: path.stat().st_mtime_ns
        for path in (tmp_path / "else where").rglob("*.parquet")
    }


def test_replacing_table_from_itself_preserves_reader_snapshots(staff, spark):
    snapshot_df = staff.read()
    assert spark.table(staff.full_name).count() == 2
    staff.replace(snapshot_df.filter("id = 1").selectExpr("*", "'new' AS note"))
    assert_rows(spark.table(staff.full_name), [(1, "Ann", 1800.0, "new")])
    assert_rows(snapshot_df, STORED_ROWS)
    assert_rows(staff.read_version(1), STORED_ROWS)


def test_snapshots_before_and_after_insert_can_be_combined_in_one_query(staff, spark):
    count_before_df = staff.read().selectExpr("count(1)")
    staff.insert(spark.sql("VALUES (3, 'Bo', 1)"))
    assert_rows(
        count_before_df.union(staff.read().selectExpr("count(1)")), [(2,), (3,)]
    )


def test_failed_write_leaves_rows_history_and_storage_unchanged(staff, spark):
    with pytest.raises(Exception, match="boom"):
        staff.replace(
            staff.read().selectExpr(
                "id", "CAST(raise_error('boom') AS STRING) AS name", "pay"
            )
        )
    assert len(list(local_path(f"{staff.location}/data").iterdir())) == 1
    with failing_writes_to("staff"):
        staff.replace(staff.read().limit(0))
    assert_rows(spark.table(staff.full_name), STORED_ROWS)
    assert staff.history().count() == 2


def test_table_and_history_survive_catalog_reset(staff, reopen, spark):
    staff.replace(staff.read().filter("id = 2"), marks={"seen": 4})
    reopened_warehouse = reopen()
    assert reopened_warehouse.table_names() == ["staff"]
    table = reopened_warehouse.open("staff")
    assert (
        isinstance(table, Table)
        and table.mark("seen") == 4
        and table.comment == "Who's who"
    )
    assert_rows(spark.table(table.full_name), STORED_ROWS[1:])
    history = rows_of(table.history().orderBy("version").drop("folders"))
    assert [row[:5] for row in history] == [
        (0, "CREATE", 0, 0, 0),
        (1, "INSERT", 2, 0, 2),
        (2, "REPLACE", 1, 0, 1),
    ]
    assert [row[5] for row in history] == sorted(row[5] for row in history)


def test_open_recovers_missed_catalog_update(staff, spark, monkeypatch):
    monkeypatch.setattr(staff, "_show", lambda: None)
    staff.replace(staff.read().filter("id = 2"))
    assert_rows(spark.table(staff.full_name), STORED_ROWS)
    Warehouse(spark, staff.warehouse.root, staff.warehouse.database).open("staff")
    assert_rows(spark.table(staff.full_name), STORED_ROWS[1:])


def test_insert_preserves_commit_from_another_session(staff, reopen, spark):
    reopen().table("staff").insert(spark.sql("VALUES (3, 'Bo', 1)"))
    version = staff.insert(spark.sql("VALUES (4, 'Cy', 1)"))
    assert spark.table(staff.full_name).count() == version.table_rows == 4


def test_failed_insert_adds_no_rows(staff, reopen, spark):
    with failing_writes_to("staff"):
        staff.insert(spark.sql("VALUES (3, 'Bo', 1)"))
    for table in (staff, reopen().table("staff")):
        assert_rows(spark.table(table.full_name), STORED_ROWS)


def test_committed_insert_tolerates_move_failure_and_completes_on_next_read(
    staff, spark
):
    original_move = staff.storage.move
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            staff.storage,
            "move",
            lambda *paths: 1 / 0 if "/data/" in paths[0] else original_move(*paths),
        )
        staff.insert(spark.sql("VALUES (3, 'Bo', 1)"))
    assert spark.table(staff.full_name).count() == 2
    assert staff.read().count() == spark.table(staff.full_name).count() == 3


def test_reader_sees_writes_from_another_session(staff, reopen):
    reader = reopen().table("staff")
    staff.replace(staff.read().filter("id = 1"))
    assert_rows(reader.read(), STORED_ROWS[:1])


def test_create_rejects_existing_catalog_table_at_different_location(warehouse, spark):
    spark.sql(f"CREATE TABLE {warehouse.qualify('theirs')} (id BIGINT) USING parquet")
    with pytest.raises(TableError, match="not stored at"):
        warehouse.table("theirs").create("id BIGINT")


def test_streaming_source_table_cannot_be_overwritten(staff):
    assert staff.stream().isStreaming
    with pytest.raises(TableError, match="stream follows"):
        staff.replace(staff.read())


def test_raises_on_missing_table_wrong_table_type_or_invalid_name(
    staff, warehouse, reopen
):
    with pytest.raises(TableError, match="does not exist"):
        warehouse.table("absent").read()
    with pytest.raises(TableError, match="stored as a Table"):
        reopen().keyed_table("staff", ["id"])
    with pytest.raises(ValueError, match="table name"):
        warehouse.table("../elsewhere")


def test_append_evolves_schema_only_when_enabled(warehouse, reopen, frame, spark):
    table = warehouse.table("sales")
    table.append(frame("id BIGINT", [(1,)]))
    extra_column_df = frame("channel STRING, id INT", [("web", 2)])
    with pytest.raises(TableError, match="no column channel"):
        table.append(extra_column_df)
    table.append(extra_column_df, add_columns=True)
    table.append(frame("id BIGINT", [(3,)]))
    table.append(extra_column_df.limit(0))

    expected = [(1, None), (2, "web"), (3, None)]
    assert_rows(table.read(), expected)
    assert_rows(spark.table(table.full_name).select("id", "channel"), expected)
    assert_rows(
        spark.table(reopen().open("sales").full_name).select("id", "channel"), expected
    )
    assert table.row_count == 3 and len(table.live_folders) == 1


def test_uncommitted_append_is_not_visible(warehouse, frame, spark):
    table = warehouse.table("sales").create("id INT")
    with failing_writes_to("sales"):
        table.append(frame("id INT", [(1,)]))
    assert table.read().count() == spark.table(table.full_name).count() == 0


def test_append_adds_new_nested_field(warehouse, spark):
    table = warehouse.table("orders")
    table.append(spark.sql("SELECT named_struct('a', 1) AS item"))
    table.append(
        spark.sql("SELECT named_struct('b', 2, 'a', 3) AS item"), add_columns=True
    )
    assert_rows(spark.table(table.full_name).select("item.*"), [(1, None), (3, 2)])


def test_log_table_keeps_first_write_per_update_id(warehouse):
    log = warehouse.log_table("figures", "n INT")
    assert log.read().count() == 0
    log.record("first", [{"n": 1}, {"n": 2}])
    log.record("first", [{"n": 9}])
    assert_rows(log.read(), [(1,), (2,)])
