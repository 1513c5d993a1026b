"""Tests for JSON record parsing. All malformed records and type mismatches are synthetic."""

from datetime import datetime

from brookmill.sources.json_records import (
    count_field_types,
    parse_lines,
    read_documents,
)
from tests.compare import assert_rows
from tests.helpers import land_files, get_physical_plan

SCHEMA = "id BIGINT, n INT, at TIMESTAMP, note STRING, share DOUBLE"
NULL_ROW = (None,) * 5


def test_type_mismatch_nulls_only_affected_field(frame):
    cases = {
        ' {"share":1,"note":"","at":"2024-03-01T12:00:00.5+02:00","n":-1,"id":9223372036854775807,"x":[]} ': (
            (2**63 - 1, -1, datetime(2024, 3, 1, 10, 0, 0, 500_000), "", 1.0),
            None,
        ),
        '{"id":"1","n":2}': ((None, 2, None, None, None), "id"),
        '{"id":1.0,"n":1e2}': (NULL_ROW, "id"),
        '{"id":9223372036854775808}': (NULL_ROW, "id"),
        '{"id":1,"n":2147483648,"at":"n/a"}': ((1, None, None, None, None), "n"),
        '{"id":{"id":1},"n":true,"share":1e-1}': ((None, None, None, None, 0.1), "id"),
        '{"at":"2024-03-01T10:00Z"}': (
            (None, None, datetime(2024, 3, 1, 10), None, None),
            None,
        ),
        '{"at":"2024-03-01T10:00:00"}': (NULL_ROW, "at"),
        '{"at":"2024-02-30T10:00:00Z"}': (NULL_ROW, "at"),
        '{"at":1709287200}': (NULL_ROW, "at"),
        '{"id":{"a":1,"a":2},"n":3}': ((None, 3, None, None, None), "id"),
        '{"note":5}': (NULL_ROW, "note"),
        '{"share":"0.5"}': (NULL_ROW, "share"),
        '{"ID":1,"n":null}': (NULL_ROW, None),
        '{"n":"x","n":3}': ((None, 3, None, None, None), None),
        '{"id":1,"n":': (NULL_ROW, "malformed"),
        '{"id":1}{"id":2}': (NULL_ROW, "malformed"),
        '[{"id":1}]': (NULL_ROW, "malformed"),
    }
    lines_df = frame("line STRING", [(line,) for line in [*cases, "", " \t"]])
    parsed_df = parse_lines(lines_df, "line", SCHEMA, keep=["line"], problem="problem")
    assert_rows(
        parsed_df, [(*values, line, error) for line, (values, error) in cases.items()]
    )


def test_lines_are_parsed_once_when_filtered(spark):
    lines_df = spark.range(3).selectExpr("CAST(id AS STRING) AS line")
    plan = get_physical_plan(
        parse_lines(lines_df, "line", SCHEMA, problem="problem").filter(
            "problem IS NULL"
        )
    )
    assert plan.count("from_json(") == 1


def test_document_yields_one_row_per_object_or_one_corrupt_row(spark, tmp_path):
    malformed_docs = [
        '[\n {"id": 1},\n {"id"',
        '[{"id": 1}, 2]',
        '[{"id": 1}, null]',
        '[{"id": 1},]',
        '{"id": 1} {"id": 2}',
    ]
    malformed_docs += [
        '{"id": 1}, {"id": 2}',
        '[{"id": 1}] [{"id": 2}]',
        '[[{"id": 1}]]',
        "null",
        "text",
    ]
    files = {
        "a b/many+.json": '[\n  {"id": 1, "note": "x"},\r\n  {"id": 1, "note": "x"},\n  {"id": "2", "Note": "y"}\n]\n',
        "one.json": '{\n "id": 3\n}',
        "none.json": " [\n] ",
        "blank.json": " \n",
        "empty.json": "",
        "notes.txt": "not JSON",
        ".hidden.json": "{}",
        "_skipped/inside.json": "{}",
        **{f"broken{index}.json": text for index, text in enumerate(malformed_docs)},
    }
    assert_rows(
        read_documents(spark, land_files(tmp_path, files), "id BIGINT, note STRING"),
        [
            *[("a b/many+.json", 1, "x", False)] * 2,
            ("a b/many+.json", None, None, False),
            ("one.json", 3, None, False),
            *[
                (f"broken{index}.json", None, None, True)
                for index in range(len(malformed_docs))
            ],
        ],
    )


def test_counts_field_types_from_raw_json_literals(frame):
    lines = [
        '{"a":1,"A":"1","\\u0062":1.0}',
        '{"a":123456789012345678901234567890123456789012,"b":1e30}',
        '{"a":"first","b":null,"a":-0}',
        '{"c":[],"d":{"a":1},"e":false}',
        '{"d":{"x":1,"x":2},"e":true}',
        '{"q\\" r":"[","q\\u0022 r":""}',
        '{"a":1} trailing',
        "{}",
    ]
    assert_rows(
        count_field_types(frame("line STRING", [(line,) for line in lines]), "line"),
        [
            ("a", "integer", 3),
            ("A", "string", 1),
            ("b", "decimal", 2),
            ("b", "null", 1),
            ("c", "array", 1),
            ("d", "object", 2),
            ("e", "boolean", 2),
            ('q" r', "string", 2),
        ],
    )
