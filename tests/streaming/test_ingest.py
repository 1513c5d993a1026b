"""The malformed JSON lines in these tests are synthetic."""

import json
import os

import pytest

from brookmill.schemas import to_struct_type
from brookmill.sources.csv_files import CsvFormat
from brookmill.sources.files import RESCUED_COLUMN, SOURCE_FILE_COLUMN, FileFormat
from brookmill.sources.json_lines import JsonLines
from brookmill.sources.load_once import FileLoader
from brookmill.streaming import ingest
from brookmill.streaming.ingest import Pace
from tests.compare import assert_rows
from tests.helpers import failing_writes_to, delete_last_commit, land_files


@pytest.mark.parametrize("file_format", [FileFormat("json"), JsonLines()])
def test_schema_evolution_preserves_types_and_infers_fields_from_new_files_only(
    reopen, tmp_path, file_format
):
    def run_ingest(files):
        table = reopen().table("bronze")
        ingest.ingest_files(
            land_files(tmp_path / "in", files), file_format, table
        ).awaitTermination()
        return table.read()

    run_ingest({"1.json": '{"id": 1}'})
    df = run_ingest(
        {
            "1.json": '{"never_read": 1}',
            "2.json": '{"id": 2, "via": "web"}\n{"id": 2.5}',
        }
    )
    assert df.dtypes == [
        ("id", "bigint"),
        (RESCUED_COLUMN, "string"),
        ("via", "string"),
    ]
    assert_rows(df, [(1, None, None), (2, None, "web"), (None, '{"id": 2.5}', None)])


@pytest.mark.parametrize(
    ("pace", "increments"), [(Pace(), 1), (Pace(files=2), 2), (Pace(bytes=1), 3)]
)
def test_rate_limit_changes_batch_count_but_not_results(
    warehouse, tmp_path, written, pace, increments
):
    input_dir = land_files(
        tmp_path / "in",
        {"1": '{"n": 1}', "2": '{"n": 2, "via": "web"}', "3": '{"n": 0.5}'},
    )
    table = warehouse.table("bronze")
    ingest.ingest_files(input_dir, JsonLines(), table, pace=pace).awaitTermination()
    assert_rows(
        table.read(), [(1.0, None, None), (2.0, "web", None), (0.5, None, None)]
    )
    assert table.current.version == len(written) == increments


def test_infers_fields_despite_duplicate_keys_and_rescues_lines_with_too_many_fields(
    warehouse, tmp_path
):
    wide_record = json.dumps({f"key{i}": i for i in range(1_001)})
    table = warehouse.table("bronze")
    file_contents = [
        '{"id": 1}',
        '{"id": 0, "id": 2, "via": {"a": 1, "a": 2}}',
        wide_record + '\n{"id": 3}',
    ]
    for i, content in enumerate(file_contents):
        ingest.ingest_files(
            land_files(tmp_path / "in", {str(i): content}), JsonLines(), table
        ).awaitTermination()
    df = table.read().select("id", "via.a", RESCUED_COLUMN)
    assert_rows(
        df, [(1, None, None), (2, 2, None), (None, None, wide_record), (3, None, None)]
    )


def test_ingestion_is_exactly_once_across_restart_and_replay(reopen, tmp_path):
    def run_ingest(files, schema):
        table = reopen().table("sales")
        ingest.ingest_json_lines(
            land_files(tmp_path / "in", files), schema, table
        ).awaitTermination()
        return table

    table = run_ingest({"a.json": '{"id": 1, "other": 0}\n\nbroken\n'}, "id INT")
    delete_last_commit(table.warehouse, "sales")
    table = run_ingest(
        {"day 2/a.json": '{"id": 1}\r\n{"id": 2}'}, to_struct_type("id INT")
    )
    assert_rows(table.read().drop(SOURCE_FILE_COLUMN), [(1,), (None,), (1,), (2,)])


def test_ingests_new_file_with_old_modification_time(warehouse, tmp_path):
    table = warehouse.table("uploads")
    input_dir = land_files(tmp_path / "in", {"a b/new+": "same"})
    ingest.ingest_whole_files(input_dir, table).awaitTermination()
    land_files(tmp_path / "in", {"old": "same", "_done": "x", "empty": ""})
    os.utime(tmp_path / "in/old", (1, 1))
    ingest.ingest_whole_files(input_dir, table).awaitTermination()
    assert_rows(
        table.read().select("file_path", "content"),
        [("a b/new+", b"same"), ("old", b"same")],
    )


def test_invalid_lines_are_quarantined_once_after_write_failure(warehouse, tmp_path):
    input_dir = land_files(
        tmp_path / "in", {"a.json": '{"id": 1}\n {"id": "x"} \n{"id":\n\n'}
    )
    sales = warehouse.table("sales")
    quarantine = warehouse.table("quarantine")
    with failing_writes_to("quarantine"):
        ingest.ingest_json_lines_with_quarantine(
            input_dir, "id INT", sales, quarantine
        ).awaitTermination()
    ingest.ingest_json_lines_with_quarantine(
        input_dir, "id INT", sales, quarantine
    ).awaitTermination()
    assert_rows(sales.read().drop(SOURCE_FILE_COLUMN), [(1,)])
    assert_rows(
        quarantine.read().drop(SOURCE_FILE_COLUMN),
        [(' {"id": "x"} ', "id"), ('{"id":', "malformed")],
    )


def test_stream_and_batch_loader_write_to_same_table_concurrently(
    warehouse, tmp_path, spark
):
    table = warehouse.table("sales")
    for i, csv_text in enumerate(["id\n1\n", "id,via\n2,web\n"]):
        query = ingest.ingest_json_lines(
            land_files(tmp_path / "json", {f"{i}.json": '{"id": 9, "via": "x"}'}),
            "id INT",
            table,
        )
        FileLoader(table).load(
            land_files(tmp_path / "csv", {f"{i}.csv": csv_text}),
            CsvFormat(),
            add_columns=True,
        )
        query.awaitTermination()
    assert_rows(
        spark.table(table.full_name).select("id", "via"),
        [(1, None), (2, "web"), (9, None), (9, None)],
    )
