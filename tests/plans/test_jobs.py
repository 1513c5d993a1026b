"""Tests for jobs that ingest landed files or streams. All records, including malformed ones, are synthetic."""

import json
from datetime import datetime

import pytest

from brookmill.plans.books import catalog
from brookmill.plans.books import jobs as books
from brookmill.plans.datasets import (
    BOOK_COLUMNS,
    DEVICE_COLUMNS,
    ORDER_COLUMNS,
    SCHEMAS,
)
from brookmill.plans.employees import jobs as employees
from brookmill.plans.iot import jobs as iot
from brookmill.plans.orders import archive, enrichment, streams
from brookmill.plans.sales import jobs as sales
from brookmill.plans.sales.reconcile import reconcile_feeds
from brookmill.plans.sales.repair import get_line_statuses, replay_repairs
from brookmill.schemas import to_struct_type
from brookmill.sources.csv_files import get_raw_field_text
from brookmill.sources.json_lines import read_fields
from brookmill.sources.load_once import FileLoader
from tests.compare import assert_rows
from tests.helpers import (
    ParquetStreamSource,
    failing_writes_to,
    land_files,
    write_parquet,
)

SECONDS_PER_DAY = 86_400


def to_json_lines(schema, *rows):
    return "\n".join(
        json.dumps(dict(zip(to_struct_type(schema).names, row, strict=True)))
        for row in rows
    )


def make_order_row(order_id, epoch_seconds, delivery, customer_id=1):
    return order_id, epoch_seconds, customer_id, 1, 5.0, None, delivery


@pytest.fixture
def order_feed(spark, tmp_path):
    return ParquetStreamSource(spark, tmp_path / "orders", SCHEMAS["order_feed"])


def test_file_upsert_updates_only_named_devices(warehouse, tmp_path):
    devices = to_json_lines(
        DEVICE_COLUMNS,
        (1, "hall", 40, 1, 19),
        (2, None, 41, 1, 20),
        (3, "attic", 42, 1, 21),
    )
    reports = to_json_lines(
        DEVICE_COLUMNS,
        (1, "new", 50, 9, 1.5),
        (1, "old", 0, 2, 0),
        (2, "x", 0, 9, 0),
        (4, None, 1, 2, 3),
    )
    table = iot.upsert_from_files(
        warehouse,
        land_files(tmp_path / "a", {"1": devices}),
        land_files(tmp_path / "b", {"1": reports}),
    )
    expected = [
        (1, "new", 50, 9, 1.5),
        (2, None, 41, 1, 20.0),
        (3, "attic", 42, 1, 21.0),
        (4, None, 1, 2, 3.0),
    ]
    assert_rows(table.read(), expected)


def test_streamed_report_with_null_name_blocks_later_device_updates(
    spark, warehouse, tmp_path
):
    source = ParquetStreamSource(spark, tmp_path / "in", SCHEMAS["iot_updates"])
    table = iot.live_device_table(warehouse)
    source.send(
        (1, "a", 1, 9, 1.0, 1),
        (1, None, 2, 1, 2.0, 2),
        (1, "b", 3, 99, 3.0, 3),
        (None, "c", 4, 1, 4.0, 3),
    )
    iot.merge_report_stream(
        source.stream, table.create(DEVICE_COLUMNS)
    ).awaitTermination()
    assert_rows(table.read(), [(1, None, 2, 1, 2.0)])
    assert_rows(warehouse.open("iot_live_keyless").read(), [(None, "c", 4, 1, 4.0, 3)])


def test_copy_books_loads_existing_rows_then_only_new_rows(warehouse, frame):
    rows = [(1, "Tides", "Ann", None, 5.0), (None, "Moss", None, "Law", None)]
    source = catalog.books_table(warehouse)
    target = warehouse.table("books_copy")
    for row in rows:
        source.insert(frame(BOOK_COLUMNS, [row]))
        catalog.copy_books(source, target).awaitTermination()
    assert_rows(target.read(), rows)


def test_cdc_files_evolve_current_books_schema(spark, reopen, tmp_path):
    def change(book_id, day, **fields):
        return json.dumps(
            {"book_id": book_id, "row_time": f"2024-01-0{day}T00:00:00Z", **fields}
        )

    first_batch = [
        change(1, 1, title="Tides"),
        change(2, 5, row_status="DELETE"),
        change(3, 1, title=7),
        "broken",
    ]
    second_batch = [
        change(1, 2, edition=9, publisher="A"),
        change(1, 2, edition=2, publisher="B"),
        change(2, 4, title="Old"),
    ]
    for index, lines in enumerate([first_batch, second_batch]):
        silver = books.apply_change_files(
            reopen(), land_files(tmp_path / "in", {str(index): "\n".join(lines)})
        )
    current_df = spark.table(silver.full_name).select(
        "book_id", "title", "publisher", "edition"
    )
    assert_rows(current_df, [(1, None, "B", "2"), (3, "7", None, None)])
    assert_rows(silver.ignored.read().select("_rescued"), [("broken",)])


def test_detects_order_country_changes_after_full_refresh(warehouse, frame, order_feed):
    def locate(countries, **options):
        rows = [
            (customer_id, None, json.dumps({"address": {"country": country}}), None, 1)
            for customer_id, country in countries.items()
        ]
        profiles_df = frame(SCHEMAS["customer_profiles"], rows)
        enrichment.stream_orders_with_country(
            order_feed.stream,
            lambda: profiles_df,
            warehouse.table("located"),
            **options,
        ).awaitTermination()
        return warehouse.table("located").read()

    order_feed.send(
        make_order_row(10, 0, 1, 1),
        make_order_row(11, 0, 1, 2),
        make_order_row(12, 0, 1, 3),
        make_order_row(None, 0, 1, 2),
    )
    original_df = locate({1: "Peru", 2: "Mali"})
    refreshed_df = locate({1: "Peru", 2: "Chad", 3: "Fiji"}, full_refresh=True)
    assert_rows(
        enrichment.find_country_changes(original_df, refreshed_df),
        [(11, 2, "Mali", "Chad"), (12, 3, None, "Fiji")],
    )


def test_parquet_load_is_idempotent_and_compaction_preserves_data(warehouse, tmp_path):
    table = warehouse.table("orders")
    book = {"book_id": 1, "quantity": 1, "subtotal": 5.0}
    batches = [
        ("1", [[book, None], None], (2, 2, 2)),
        ("2", [[book]], (1, 3, 3)),
        ("1", [[book]], (0, 3, 3)),
    ]
    for file_name, book_arrays, expected_counts in batches:
        write_parquet(
            tmp_path / "in" / file_name,
            ORDER_COLUMNS,
            [(7, 0, 1, 1, 5.0, book_array) for book_array in book_arrays],
        )
        assert_rows(
            archive.load_new_parquet_files(table, str(tmp_path / "in")),
            [expected_counts],
        )
    assert_rows(
        archive.compact_with_report(table).drop("size_bytes"),
        [("before", 3, 1, 3, 2), ("after", 3, 1, 3, 1)],
    )


def test_orders_over_a_week_late_are_routed_to_late_table(warehouse, order_feed):
    order_feed.send(
        make_order_row(1, 9 * SECONDS_PER_DAY, 1),
        make_order_row(2, 0, 1),
        make_order_row(3, 2 * SECONDS_PER_DAY, 2),
        make_order_row(4, SECONDS_PER_DAY, 2),
        make_order_row(5, None, 2),
    )
    on_time_table = warehouse.table("on_time")
    late_table = warehouse.table("late")
    streams.route_late_orders(
        order_feed.stream, on_time_table, late_table
    ).awaitTermination()
    assert_rows(
        late_table.read().select("order_id", "seconds_behind"),
        [(4, 8 * SECONDS_PER_DAY)],
    )
    assert_rows(on_time_table.read().select("order_id"), [(1,), (2,), (3,), (5,)])


def test_deduplication_keeps_first_delivered_order(warehouse, order_feed):
    table = warehouse.table("once")
    initial_orders = [
        make_order_row(1, None, 1),
        make_order_row(1, 8, 1),
        make_order_row(1, 2, 2),
        make_order_row(None, 1, 1),
    ]
    for orders in (initial_orders, [make_order_row(1, 0, 3), make_order_row(2, 0, 3)]):
        order_feed.send(*orders)
        streams.stream_deduplicated_orders(order_feed.stream, table).awaitTermination()
    assert_rows(table.read(), [make_order_row(1, 8, 1), make_order_row(2, 0, 3)])


def test_archive_ingests_every_line_of_each_file_exactly_once(warehouse, tmp_path):
    for files in ({"a.csv": '\ufeffid\n\n "x\n'}, {"b.json": "{\n{\n"}):
        sales.archive_lines(warehouse, land_files(tmp_path / "in", files))
    expected = [
        ("a.csv", "id"),
        ("a.csv", ""),
        ("a.csv", ' "x'),
        *[("b.json", "{")] * 2,
    ]
    assert_rows(sales.read_archive(warehouse), expected)


def test_csv_channel_remains_string_when_first_value_is_numeric(warehouse, tmp_path):
    loader = FileLoader(sales.sales_table(warehouse))
    for index, text in enumerate(
        [
            "sale_id,quantity\n1,x\n",
            "channel,sale_id\n7,2\n",
            "sale_id,channel\n3,web\n",
        ]
    ):
        sales.load_csv(loader, land_files(tmp_path / "in", {str(index): text}))
    sales_df = loader.table.read()
    actual_df = sales_df.select(
        "sale_id", "quantity", get_raw_field_text(sales_df, "channel")
    )
    assert_rows(actual_df, [(1, None, None), (2, None, "7"), (3, None, "web")])


def test_json_sales_schema_evolves_without_data_loss(reopen, tmp_path):
    lines = [
        '{"sale_id":1}\n{',
        '{"sale_id":2,"discount":"n/a","Channel":"x"}',
        '{"discount":0.25,"channel":"web"}',
    ]
    for index, line in enumerate(lines):
        sales.stream_evolving_json(
            reopen(), land_files(tmp_path / "in", {str(index): line})
        ).awaitTermination()
    sales_df = read_fields(
        sales.sales_table(reopen()).read(),
        "sale_id BIGINT, channel STRING, discount DOUBLE",
    )
    assert_rows(
        sales_df,
        [(1, None, None), (None, None, None), (2, None, None), (None, "web", 0.25)],
    )


@pytest.mark.parametrize("broken_table", ["sales_quarantine", "sales"])
def test_repair_replay_is_idempotent_after_write_failure(
    reopen, frame, tmp_path, broken_table
):
    folder = land_files(tmp_path / "in", {"a": '{"sale_id":1}\nbad\nbad\nworse'})
    sales.stream_json_with_quarantine(reopen(), folder).awaitTermination()
    repair_rows = [
        ("a", "bad", '{"sale_id":3}', 1),
        ("a", "bad", '{"sale_id":2}', 2),
        ("a", "worse", '{"sale_id":"x"}', 1),
    ]
    repairs_df = frame(
        SCHEMAS["sales_repairs"], [*repair_rows, ("b", "worse", "{}", 1)]
    )
    with failing_writes_to(broken_table):
        replay_repairs(reopen(), repairs_df)
    for _ in range(2):
        replay_repairs(reopen(), repairs_df)
    statuses_df = get_line_statuses(reopen()).select(
        "status", "repair_batch", "sale_id"
    )
    assert_rows(
        statuses_df,
        [("sound", None, 1), *[("resolved", 1, 3)] * 2, ("open", None, None)],
    )
    assert_rows(
        sales.read_quarantine(reopen()).select("line"), [("bad",), ("bad",), ("worse",)]
    )


def test_feed_reconciliation_keeps_most_complete_record(warehouse, tmp_path):
    csv_text = "sale_id,book_id,quantity,sale_date\n1,5,,\n1,5,,\n2,7,1,2024-03-01 10:00:00\nx,1,1,\n"
    json_text = '{"sale_id":1,"book_id":5,"quantity":2}\n{"sale_id":2,"book_id":6,"quantity":1,"customer_id":3}'
    json_text += '\n{"sale_id":3}'
    table = reconcile_feeds(
        warehouse,
        land_files(tmp_path / "c", {"1": csv_text}),
        land_files(tmp_path / "j", {"1": json_text}),
    )
    assert_rows(
        table.read(),
        [
            (1, 5, None, 2, None, 2, 1, False),
            (2, 7, None, 1, datetime(2024, 3, 1, 10), 1, 1, True),
            (3, None, None, None, None, 0, 1, False),
        ],
    )
    assert_rows(
        warehouse.open("sales_keyless").read().select("book_id", "feed"), [(1, "csv")]
    )


def test_maintenance_rewrites_table_once(warehouse, frame, written):
    table = employees.employee_table(warehouse)
    employees.insert_batches(
        table, frame(SCHEMAS["employees"], [(2, "Bo", 1.0, 1), (1, "Ann", 2.0, 2)])
    )
    written.clear()
    report = employees.run_upkeep(table, ["id"])
    assert len(written) == 1 and report.expiry.left.count() == 0
    assert [tuple(row) for row in table.read().collect()] == [
        (1, "Ann", 2.0),
        (2, "Bo", 1.0),
    ]
