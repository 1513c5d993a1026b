"""Tests for idempotent file loading. All ragged CSV rows and type mismatches are synthetic."""

import gzip

import pytest

from brookmill.operators.layout import compact
from brookmill.sources.csv_files import CsvFormat, get_raw_field_text
from brookmill.sources.files import RESCUED_COLUMN, SOURCE_FILE_COLUMN, FileFormat
from brookmill.sources.json_lines import JsonLines
from brookmill.sources.load_once import FileLoader, LoadResult
from brookmill.tables import TableError
from tests.compare import assert_rows
from tests.helpers import failing_writes_to, land_files


@pytest.fixture
def loader(warehouse):
    return FileLoader(
        warehouse.table("sales").create(
            f"id BIGINT, n INT, {SOURCE_FILE_COLUMN} STRING"
        )
    )


def test_loads_each_file_once_using_its_own_header(loader, reopen, tmp_path):
    input_dir = land_files(
        tmp_path / "in",
        {
            "a [1]+%.csv": "id,n\n1,10\n\n2\n3,1.5,surplus\nid,n\n  \n",
            "closed.csv": "id,n\n",
        },
    )
    assert loader.load(input_dir, CsvFormat()) == LoadResult(
        files_loaded=2, rows_added=5
    )

    land_files(
        tmp_path / "in",
        {
            "a [1]+%.csv": "id,n\n9,9\n",
            "day 2/b.csv": 'via,N,id\r\n"x, ""y""",40,4\r\n"",,5\r\n',
        },
    )
    restarted_loader = FileLoader(reopen().table("sales"))
    with pytest.raises(TableError, match="no column via"):
        restarted_loader.load(input_dir, CsvFormat())
    assert restarted_loader.load(
        input_dir, CsvFormat(), add_columns=True
    ) == LoadResult(1, 2)
    assert restarted_loader.load(input_dir, CsvFormat()) == LoadResult(0, 0)

    assert_rows(
        restarted_loader.table.read().drop(SOURCE_FILE_COLUMN, RESCUED_COLUMN),
        [
            (1, 10, None),
            (2, None, None),
            (3, None, None),
            *[(None,) * 3] * 2,
            (4, 40, 'x, "y"'),
            (5, None, None),
        ],
    )
    assert_rows(
        restarted_loader.rows_per_file(),
        [("a [1]+%.csv", 1, 5), ("closed.csv", 1, 0), ("b.csv", 2, 2)],
    )


@pytest.mark.parametrize("broken_table", ["sales_files", "sales"])
def test_failed_load_is_retried_with_same_load_number(
    loader, reopen, tmp_path, broken_table
):
    input_dir = land_files(tmp_path / "in", {"a.csv": "id,n\n1,1\n"})
    loader.load(input_dir, CsvFormat())
    land_files(tmp_path / "in", {"b.csv": "id,n\n2,2\n"})
    with failing_writes_to(broken_table):
        loader.load(input_dir, CsvFormat())

    restarted_loader = FileLoader(reopen().table("sales"))
    assert_rows(restarted_loader.rows_per_file(), [("a.csv", 1, 1)])
    compact(restarted_loader.table)
    restarted_loader.load(
        land_files(tmp_path / "in", {"c.csv": "id,n\n3,3\n"}), CsvFormat()
    )
    assert_rows(
        restarted_loader.rows_per_file(),
        [("a.csv", 1, 1), ("b.csv", 2, 1), ("c.csv", 2, 1)],
    )


def test_backlog_is_loaded_in_batches(loader, tmp_path):
    input_dir = land_files(
        tmp_path / "in",
        {"skip.txt": "x", **{f"{n}.json": f'{{"n": {n}}}' for n in range(3)}},
    )
    assert loader.load(
        input_dir, FileFormat("json"), pattern="*.json", files_per_load=2
    ) == LoadResult(3, 3)
    assert_rows(
        loader.rows_per_file(), [("0.json", 1, 1), ("1.json", 1, 1), ("2.json", 2, 1)]
    )


def test_missing_directory_loads_nothing(loader, tmp_path):
    assert loader.load(str(tmp_path / "not yet"), CsvFormat()) == LoadResult(0, 0)


def test_multiline_csv_load_preserves_special_characters_and_infers_types(
    warehouse, tmp_path
):
    text = 'id;title;code;price\n1;" a;b ""c"" \\\n\n  \nd\r\ne";007;2.5\n;  é🙂 ;1;NaN\n;;;\n'
    loader = FileLoader(warehouse.table("books"))
    loader.load(
        land_files(tmp_path / "in", {"books.csv": text}),
        CsvFormat(delimiter=";", multiline=True),
    )
    df = loader.table.read().drop(SOURCE_FILE_COLUMN, RESCUED_COLUMN)
    assert df.dtypes == [
        ("id", "bigint"),
        ("title", "string"),
        ("code", "string"),
        ("price", "double"),
    ]
    assert_rows(
        df,
        [
            (1, ' a;b "c" \\\n\n  \nd\r\ne', "007", 2.5),
            (None, "  é🙂 ", "1", float("nan")),
            (None,) * 4,
        ],
    )


def test_headerless_files_map_columns_by_position(loader, tmp_path):
    loader.load(
        land_files(tmp_path / "in", {"a.csv": "1|2\n3\n"}),
        CsvFormat(delimiter="|", header=False),
    )
    assert_rows(
        loader.table.read().drop(SOURCE_FILE_COLUMN, RESCUED_COLUMN),
        [(1, 2), (3, None)],
    )


@pytest.mark.parametrize("files_per_load", [1, 2])
@pytest.mark.parametrize(
    ("file_format", "form"),
    [
        (CsvFormat(), "price\n%s\n"),
        (JsonLines(), '{"price": %s}'),
        (FileFormat("json"), '{"price": %s}'),
    ],
)
def test_inferred_types_do_not_depend_on_batch_size(
    warehouse, tmp_path, file_format, form, files_per_load
):
    input_dir = land_files(tmp_path / "in", {"a": form % 10, "b": form % 10.5})
    table = warehouse.table("prices")
    FileLoader(table).load(input_dir, file_format, files_per_load=files_per_load)
    assert_rows(
        table.read().selectExpr("typeof(price)", "price"),
        [("double", 10.0), ("double", 10.5)],
    )


def test_rescues_values_that_do_not_match_inferred_type(warehouse, tmp_path):
    loader = FileLoader(warehouse.table("sales"))
    timestamp_text = "2024-03-01 10:00:00"
    for file_name, lines in (
        ("a.csv", f"7,{timestamp_text}"),
        ("b.csv", "web,soon\n+07,\n,"),
    ):
        loader.load(
            land_files(tmp_path / "in", {file_name: f"via,at\n{lines}\n"}), CsvFormat()
        )
    df = loader.table.read()
    assert_rows(
        df.select(
            "via",
            get_raw_field_text(df, "via"),
            get_raw_field_text(df, "at"),
            df[RESCUED_COLUMN].isNull(),
        ),
        [
            (7, "7", timestamp_text, True),
            (None, "web", "soon", False),
            (7, "+07", None, False),
            (None, None, None, True),
        ],
    )


def test_scans_split_and_compressed_files_once_and_skips_only_headers(
    loader, tmp_path, configure, written
):
    configure("spark.sql.files.maxPartitionBytes", 64)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    text = "\ufeffn,id\n" + "".join(f"{n},1\n" for n in range(40))
    input_dir = land_files(tmp_path / "in", {"a.csv": text})
    (tmp_path / "in/b.csv.gz").write_bytes(gzip.compress(text.encode()))
    loader.load(input_dir, CsvFormat())
    assert_rows(loader.table.read().select("id", "n"), [(1, n) for n in range(40)] * 2)
    assert sum(plan.count("FileScan") for _, plan in written) == 1
