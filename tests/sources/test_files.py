import pytest

from brookmill.sources.files import (
    TEXT_LINES,
    WHOLE_FILES,
    FileFormat,
    SchemaError,
    file_name,
    read_files,
    with_relative_paths,
)
from brookmill.sources.inventory import list_data_files, build_file_inventory
from tests.compare import assert_rows
from tests.helpers import land_files

FILE_TREE = {
    "a b/w+1/x%20[1].json": "é",
    "a b/w+1/empty": "",
    "a b/.draft": "12",
    "_meta=1/seen": "123",
    "top.txt": "a\r\nb",
}


@pytest.mark.parametrize(
    ("name", "options"),
    [
        ("json", {}),
        ("csv", {"header": "true", "sep": "|"}),
        ("parquet", {}),
        ("orc", {}),
    ],
)
def test_reads_each_format_with_inferred_schema(spark, frame, tmp_path, name, options):
    rows = [(2**40, "a,b", 1.5), (2, None, None)]
    frame("id BIGINT, label STRING, score DOUBLE", rows).write.save(
        str(tmp_path / "in/deep"), name, **options
    )
    assert_rows(
        read_files(spark, str(tmp_path / "in"), FileFormat(name, options)), rows
    )


def test_inference_supports_string_only_mode_and_schema_hints(spark, tmp_path):
    input_dir = land_files(
        tmp_path, {"a.json": '{"id": 1, "price": 2.50, "tags": null}'}
    )
    assert_rows(
        read_files(spark, input_dir, FileFormat("json", infer_types=False)),
        [("1", "2.50", None)],
    )
    result_df = read_files(
        spark, input_dir, FileFormat("json", expected="id STRING, tags ARRAY<INT>")
    )
    assert result_df.dtypes == [
        ("id", "bigint"),
        ("tags", "array<int>"),
        ("price", "double"),
    ]
    assert read_files(
        spark, input_dir, FileFormat("json", expected="id DOUBLE")
    ).dtypes[0] == ("id", "double")


def test_empty_directory_raises_schema_error(spark, tmp_path):
    with pytest.raises(SchemaError):
        read_files(spark, str(tmp_path), FileFormat("json"))


def test_text_reader_preserves_source_file_name_and_blank_lines(spark, tmp_path):
    lines_df = TEXT_LINES.read(
        spark, [land_files(tmp_path, {"a b+é%.csv": "x\n\n y\r\n"})]
    )
    assert_rows(
        lines_df.select(file_name(), "value"),
        [("a b+é%.csv", line) for line in ("x", "", " y\r")],
    )


def test_whole_file_reader_skips_empty_and_hidden_files(spark, tmp_path):
    root = land_files(tmp_path / "_root dir", FILE_TREE)
    files_df = with_relative_paths(read_files(spark, root, WHOLE_FILES), root)
    assert_rows(
        files_df.select("file_path", "content"),
        [("a b/w+1/x%20[1].json", "é".encode()), ("top.txt", b"a\r\nb")],
    )
    assert list_data_files(spark, [root], "*.txt").count() == 1


def test_inventory_lists_every_file(spark, tmp_path):
    root = land_files(tmp_path / "root dir", FILE_TREE)
    (tmp_path / "root dir/no files").mkdir()
    inventory_df = build_file_inventory(spark, root)
    assert_rows(
        inventory_df.drop("modified_at"),
        [
            ("a b/w+1/x%20[1].json", "x%20[1].json", 2, True),
            ("a b/w+1/empty", "empty", 0, False),
            ("a b/.draft", ".draft", 2, False),
            ("_meta=1/seen", "seen", 3, False),
            ("top.txt", "top.txt", 4, True),
        ],
    )
    modified_micros = (
        inventory_df.filter("file_name = 'top.txt'")
        .selectExpr("unix_micros(modified_at)")
        .first()[0]
    )
    assert modified_micros == (tmp_path / "root dir/top.txt").stat().st_mtime_ns // 1000


def test_inventory_of_empty_directory_is_empty(spark, tmp_path):
    assert build_file_inventory(spark, str(tmp_path)).count() == 0
