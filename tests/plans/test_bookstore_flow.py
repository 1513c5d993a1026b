"""The customers and malformed files in this module are synthetic test data."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.errors import AnalysisException

from brookmill.operators.describe import get_table_details
from brookmill.plans.bookstore.base_tables import BaseTables
from brookmill.plans.bookstore.flow import (
    BookstorePipeline,
    books_sales_sql,
    create_books_sales_view,
)
from brookmill.plans.customers.jobs import refresh_lookup
from brookmill.plans.orders.enrichment import ingest_raw, raw_table
from tests.compare import assert_rows
from tests.helpers import failing_writes_to, land_files, get_physical_plan


def make_order_json(order_id, customer_id, *book_ids):
    books = [
        {"book_id": book_id, "quantity": 1, "subtotal": 2.5} for book_id in book_ids
    ]
    record = {
        "order_id": order_id,
        "order_timestamp": 60,
        "customer_id": customer_id,
        "quantity": len(books),
    }
    return json.dumps({**record, "books": books}) + "\n"


def make_book_change_json(book_id, day, title=None, author=None):
    status = "UPDATE" if title else "DELETE"
    timestamp = f"2024-01-{day:02d}T00:00:00Z"
    return (
        json.dumps(
            {
                "book_id": book_id,
                "title": title,
                "author": author,
                "row_status": status,
                "row_time": timestamp,
            }
        )
        + "\n"
    )


def make_customer_json(customer_id, country):
    return (
        json.dumps(
            {
                "customer_id": customer_id,
                "profile": json.dumps({"address": {"country": country}}),
            }
        )
        + "\n"
    )


FIRST_BATCH_FILES = {
    "customers/1.json": make_customer_json(1, "Norway"),
    "orders/1.json": make_order_json(10, 1, 1, 2)
    + make_order_json(None, 1, 1)
    + make_order_json(11, 2, 2),
    "books/1.json": make_book_change_json(1, 2, "Tides", "Ann")
    + make_book_change_json(2, 1, "Moss", "Bo"),
}
SECOND_BATCH_FILES = {
    "orders/2.json": make_order_json(12, 2, 1),
    "books/2.json": make_book_change_json(2, 3)
    + make_book_change_json(1, 1, "Stale", "Cy"),
}
NEW_CUSTOMER_FILES = {"customers/2.json": make_customer_json(2, "Peru")}


def assert_final_state(pipeline):
    expected_gold = [
        ("author_counts_state", "Ann", 1),
        ("books_sales", "Tides", 2),
        ("books_sales", "Tides", 1),
    ]
    assert_rows(pipeline.gold_outputs(), expected_gold)
    order_timestamp = datetime(1970, 1, 1, 0, 1)
    assert_rows(
        pipeline.orders_cleaned.table.read().select(
            "order_id", "order_timestamp", "country"
        ),
        [
            (10, order_timestamp, "Norway"),
            (11, order_timestamp, None),
            (12, order_timestamp, "Peru"),
        ],
    )
    assert_rows(
        pipeline.orders_cleaned.totals(),
        [("orders_cleaned", "valid_order_number", "drop", 3, 1)],
    )


def test_triggered_runs_resume_in_a_new_session(
    spark, reopen, tmp_path, written, any_size
):
    first_run = BookstorePipeline(
        reopen(), land_files(tmp_path / "landing", FIRST_BATCH_FILES)
    )
    first_run.refresh()
    assert_rows(
        first_run.author_counts.read().drop("updated_time"), [("Ann", 1), ("Bo", 1)]
    )

    second_run = BookstorePipeline(
        reopen(),
        land_files(tmp_path / "landing", SECOND_BATCH_FILES | NEW_CUSTOMER_FILES),
    )
    second_run.refresh()
    assert_final_state(second_run)
    assert not any(
        "profile" in plan for folder, plan in written if "/orders_cleaned/" in folder
    )
    assert {data_type for _, data_type in second_run.books_bronze.read().dtypes} == {
        "string"
    }
    for table in (
        second_run.orders_raw,
        second_run.customers,
        second_run.orders_cleaned.table,
        second_run.author_counts,
    ):
        assert get_table_details(spark, table.full_name)["Comment"]
    attached_warehouse = reopen().attach()
    create_books_sales_view(attached_warehouse)
    assert spark.table(attached_warehouse.qualify("books_sales")).count() == 2
    assert (
        spark.table(attached_warehouse.qualify("orders_cleaned_metrics")).count() == 2
    )


def test_continuous_run_starts_without_input_and_ingests_new_files(
    spark, reopen, tmp_path
):
    pipeline = BookstorePipeline(reopen(), str(tmp_path / "landing"))
    with pipeline.start("100 milliseconds") as job:
        for files in (
            {"customers/1.json": FIRST_BATCH_FILES["customers/1.json"]},
            FIRST_BATCH_FILES,
            NEW_CUSTOMER_FILES,
            SECOND_BATCH_FILES,
        ):
            land_files(tmp_path / "landing", files)
            job.catch_up()
        assert not job.await_termination(0.1)
        assert (
            sum(bool(result.removed) for result in pipeline.run_upkeep(timedelta(0)))
            == 5
        )
        assert len(pipeline.orders_cleaned.table.live_folders) == 1
        assert_final_state(pipeline)
    assert not spark.streams.active

    resumed_pipeline = BookstorePipeline(reopen(), str(tmp_path / "landing"))
    resumed_pipeline.refresh()
    assert_final_state(resumed_pipeline)


def test_sales_view_uses_aqe_skew_join_for_hot_key(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    books_expr = "array(named_struct('book_id', IF(id % 10 = 0, id % 999, 1))) AS books"
    orders = spark.range(50_000, numPartitions=8).selectExpr(
        "id AS quantity", books_expr
    )
    books = spark.range(999).selectExpr("id AS book_id", "'any' AS title")
    sales = spark.sql(
        books_sales_sql("{orders}", "{books}"), orders=orders, books=books
    )
    assert len(sales.collect()) == 50_000 and "skew=true" in get_physical_plan(sales)


def test_bronze_evolves_schema_preserves_decimals_and_rescues_type_mismatches(
    warehouse, tmp_path
):
    lines = [
        '{"order_id": 1, "total": 10}',
        '{"order_id": 2, "total": 10.5, "coupon": "X"}',
        '{"order_id": "K3"}',
    ]
    for index, line in enumerate(lines):
        ingest_raw(
            warehouse, land_files(tmp_path / "in", {f"{index}.json": line})
        ).awaitTermination()
    bronze_df = (
        raw_table(warehouse)
        .read()
        .select("order_id", "total", "coupon", "_rescued", "increment_no")
    )
    assert_rows(
        bronze_df,
        [
            (1, 10.0, None, None, 1),
            (2, 10.5, "X", None, 2),
            (None, None, None, lines[2], 3),
        ],
    )
    history = raw_table(warehouse).history().select("operation", "table_rows")
    assert_rows(history, [("CREATE", 0), ("APPEND", 1), ("APPEND", 2), ("APPEND", 3)])


def test_failed_lookup_refresh_preserves_previous_version(spark, warehouse, tmp_path):
    table = refresh_lookup(
        warehouse,
        land_files(tmp_path / "in", {"1.json": make_customer_json(1, "Norway")}),
    )
    with failing_writes_to("customers"):
        refresh_lookup(
            warehouse,
            land_files(tmp_path / "in", {"2.json": make_customer_json(2, "Peru")}),
        )
    assert_rows(spark.table(table.full_name).select("customer_id"), [(1,)])


def test_base_tables_reject_string_ids(spark, warehouse):
    books = BaseTables(warehouse).books
    with pytest.raises(AnalysisException):
        books.insert(
            spark.sql("SELECT 'Tides' AS title, 'K7' AS book_id"), by_name=True
        )
    assert books.read().count() == 0
