"""Tests for JSON Lines ingestion. All malformed records and type mismatches are synthetic."""

import json
from collections import Counter
from datetime import datetime

import pytest

from brookmill.sources.files import RESCUED_COLUMN, SOURCE_FILE_COLUMN
from brookmill.sources.json_lines import JsonLines, read_fields, value_counts
from brookmill.sources.load_once import FileLoader
from tests.compare import assert_rows
from tests.helpers import land_files


@pytest.fixture
def load(warehouse, tmp_path):
    """Provide a function that loads each batch of lines separately and returns the table as a DataFrame."""

    def load_batches(file_format, *batches):
        loader = FileLoader(warehouse.table("bronze"))
        for index, lines in enumerate(batches):
            loader.load(
                land_files(tmp_path / "in", {str(index): "\n".join(lines)}),
                file_format,
                add_columns=True,
            )
        return loader.table.read().drop(SOURCE_FILE_COLUMN)

    return load_batches


@pytest.mark.parametrize("found_as", ["typed", "variant"])
def test_initial_field_type_and_casing_do_not_affect_later_values(load, found_as):
    df = load(
        JsonLines(found_as),
        ['{"off":"n/a","Via":"x","code":0.5}'],
        ['{"off":0.25,"via":"web","code":9007199254740993}'],
    )
    assert "via~2" in df.columns
    assert_rows(
        read_fields(df, "off DOUBLE, via STRING, code BIGINT, absent INT"),
        [(None, None, None, None), (0.25, "web", 9007199254740993, None)],
    )


@pytest.mark.parametrize("found_as", ["typed", "text", "variant"])
def test_values_round_trip_regardless_of_column_type(load, found_as):
    values = [
        "7",
        "0.5",
        '"7"',
        "true",
        '{"a":1}',
        "[1]",
        "-12345678.9",
        "0.00001",
        "1234567890123456789012",
    ]
    values += [
        "0.1234567890123456789",
        "9223372036854775807",
        '{"a":null,"b":[{}]}',
        '[1.5,null,"x"]',
        "[]",
        '""',
    ]
    values += ['" é\\n🙂"']
    names = [f"n{index}" for index in range(6)]
    first_line = (
        "{" + ",".join(f'"{name}":{value}' for name, value in zip(names, values)) + "}"
    )
    malformed_lines = ['{"n0":1', '{"n0":1,}', '{"n0":01}', '{"n0":1} x', "[1]"]
    later_lines = [
        f' {{"{name}": 0, "{name}" : {value}}}\r'
        for name in names[:1]
        for value in values
    ]
    later_lines += [f'{{"{name}":{value}}}' for name in names[1:] for value in values]

    field_value_pairs = [
        *zip(names, values),
        *((name, value) for name in names for value in values),
    ]
    expected = Counter(
        (name, json.loads(value) if value[0] == '"' else value)
        for name, value in field_value_pairs
    )
    expected.update((None, line) for line in malformed_lines)
    df = load(
        JsonLines(found_as),
        [first_line],
        [*later_lines, *malformed_lines, "", '{"n0":1,"n0":null}'],
    )
    assert_rows(value_counts(df), [(*key, count) for key, count in expected.items()])


def test_infers_types_and_rescues_only_type_mismatches(load):
    valid_lines = [
        '{"id":1,"items":[{"n":1},null],"at":"2024-03-01T12:00:00+02:00"}',
        '{"id":null,"items":[{"n":2.5}]}',
    ]
    df = load(
        JsonLines(declared="at TIMESTAMP", expected="id DOUBLE"),
        [*valid_lines, '{"at":"soon"}'],
    )
    assert df.drop(RESCUED_COLUMN).dtypes == [
        ("at", "timestamp"),
        ("id", "double"),
        ("items", "array<struct<n:double>>"),
    ]
    assert_rows(
        df,
        [
            (datetime(2024, 3, 1, 10), 1.0, [(1.0,), None], None),
            (None, None, [(2.5,)], None),
            (None, None, None, '{"at":"soon"}'),
        ],
    )


def test_rescues_entire_line_when_fields_exceed_column_limit(load):
    wide_record = json.dumps(
        {"id": 1, **{f"key{index}": index for index in range(1_001)}}
    )
    df = load(JsonLines("variant", declared="id INT"), [wide_record, '{"id":2}'])
    assert_rows(df, [(1, wide_record), (2, None)])
    assert_rows(read_fields(df, "id INT, key1000 INT"), [(1, 1_000), (2, None)])


def test_loads_edge_case_field_names_and_nested_values(load):
    line = '{"a":1,"A":2,"a~2":3,"_rescued":4,"x.`y z":5,"":6,"e":{},"c":{"k":1,"K":2},"d":{"a`b":1,"1":[]}}'
    df = load(JsonLines(), [line])
    assert_rows(read_fields(df, "A INT, `a~2` BIGINT, `x.``y z` BIGINT"), [(2, 3, 5)])
    assert value_counts(df).count() == 9
