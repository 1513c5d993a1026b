import pytest

from brookmill import Warehouse
from brookmill.operators.layout import cluster, compact, get_file_totals
from brookmill.session import unique_name
from tests.compare import assert_rows
from tests.helpers import measure_shuffle_row_counts

SCHEMA = "id BIGINT, n INT"


def test_latest_upsert_supersedes_earlier_rows_and_compaction_removes_them(
    warehouse, reopen, frame, spark
):
    table = warehouse.keyed_table("totals", ["id"], shown_if="n >= 0")
    table.upsert(frame(SCHEMA, [(None, 0), (1, 0), (1, 0), (2, 0), (3, 0)]))
    table.upsert(frame(SCHEMA, [(None, 1), (1, 1), (4, 1)]))
    table.upsert(
        frame(f"{SCHEMA}, note STRING", [(1, 2, "x"), (1, 3, "y"), (2, -1, None)])
    )

    expected = [(None, 1, None), (1, 2, "x"), (1, 3, "y"), (3, 0, None), (4, 1, None)]
    for df in (
        table.read(),
        spark.table(table.full_name),
        spark.table(reopen().open("totals").full_name),
    ):
        assert_rows(df, expected)
    assert_rows(
        table.rows_of(frame("id INT", [(None,), (2,), (2,)])),
        [(None, 1, None), (2, -1, None)],
    )

    compact(table)
    assert_rows(spark.table(table.full_name), expected)
    assert (
        spark.table(table.stored_name).count() == table.row_count == 6
        and get_file_totals(table).file_count == 1
    )


def test_small_key_lookup_does_not_shuffle_table(warehouse, spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    table = warehouse.keyed_table("totals", ["id"])
    for step in (1, 2):
        table.upsert(
            spark.range(0, 5_000, step).selectExpr(
                "nullif(id, 0) AS id", f"{step} AS n"
            )
        )
    matched_df = table.rows_of(spark.range(3).selectExpr("nullif(id, 0) AS id"))
    assert 0 < sum(measure_shuffle_row_counts(matched_df)) < 100
    assert_rows(matched_df, [(None, 2), (1, 1), (2, 2)])


def test_lookup_by_non_key_column_excludes_superseded_rows(
    warehouse, frame, as_if_large
):
    table = warehouse.keyed_table("totals", ["id"])
    table.upsert(frame(SCHEMA, [(1, 0), (2, 0)]))
    table.upsert(frame(SCHEMA, [(1, 1)]))
    assert_rows(table.rows_of(frame("n INT", [(0,)])), [(2, 0)])


@pytest.mark.parametrize(
    ("kind", "options"),
    [("table", []), ("keyed_table", [["id"]]), ("partitioned_table", ["n"])],
)
def test_catalog_readers_see_consistent_row_count_after_each_statement(
    spark, tmp_path, monkeypatch, kind, options
):
    warehouse = Warehouse(spark, str(tmp_path / "a, b"), unique_name("test"))
    table = getattr(warehouse, kind)("numbers", *options)
    df = spark.range(300).selectExpr("id", "int(id % 3) AS n")
    table.replace(df.filter("id < 100"))
    (table.upsert if kind == "keyed_table" else table.append)(df.filter("id >= 100"))

    counts, original_sql = [], spark.sql

    def run_and_count(statement):
        result = original_sql(statement)
        counts.append(spark.table(table.full_name).count())
        return result

    monkeypatch.setattr(spark, "sql", run_and_count)
    compact(table)
    cluster(table, ["id"])
    assert len(counts) >= 2 and set(counts) == {300}
