"""Tests for JSON field extraction, string casts and type inference. All malformed inputs are synthetic."""

from datetime import date, datetime

import pytest

from brookmill.functions.json_text import with_json_fields
from brookmill.functions.plain_text import infer_types, cast_text_sql
from brookmill.schemas import to_struct_type
from tests.compare import assert_rows

INVALID_JSON_OBJECTS = [
    "",
    "free text",
    "null",
    "7",
    '{"name": "cut',
    '{"name": "a"',
    '{"name": "a"} trailing',
    '{"name": "a"}]',
    '{"name": "a"},{"name": "b"}',
    '{"name": "a"},{"__end_of_text": "1"}]',
    '[{"name": "a"}]',
    "{'name': 'a'}",
    '{"name": NaN}',
    '{"name": "short escape \\u00e"}',
    '{\n"name": "unclosed\n}',
    '{"name": "a", "home": {"town": tru}}',
    None,
]


def test_json_fields_are_decoded_and_case_sensitive(frame):
    cases = {
        '{"home": {"town": " L\\u00f8r "}, "name": "A\\"B"}': ('A"B', " Lør ", True),
        '\n{ "name" : 5, "home": {"town": {"zip" : [1, true]}} }\n': (
            "5",
            '{"zip":[1,true]}',
            True,
        ),
        '{"Name": "a", "gift": {"name": "b", "town": "c"}, "town": "d"}': (
            None,
            None,
            True,
        ),
        '{"home": "1 Row", "name": "after"}': ("after", None, True),
        '{"home": [{"town": "x"}], "name": null}': (None, None, True),
        "{}": (None, None, True),
        '{"name": "' + "\\n" * 100_000 + '"}': ("\n" * 100_000, None, True),
        **dict.fromkeys(INVALID_JSON_OBJECTS, (None, None, False)),
    }
    raw_df = frame("text STRING", [(text,) for text in cases])
    parsed_df = with_json_fields(
        raw_df, "text", {"name": "name", "town": "home.town"}, readable="ok"
    )
    assert_rows(parsed_df, [(text, *expected) for text, expected in cases.items()])


@pytest.mark.parametrize(
    ("sql_type", "valid", "invalid"),
    [
        (
            "INT",
            {"+7": 7, "-007": -7},
            ["1.5", "1.0", " 1", "1\n", "two", "2147483648", "", "١"],
        ),
        (
            "DOUBLE",
            {"1e3": 1000.0, ".5": 0.5, "-Infinity": float("-inf")},
            ["1d", "0x1p3", "1,5"],
        ),
        ("BOOLEAN", {"TRUE": True, "false": False}, ["y", "1"]),
        ("DATE", {"2024-02-29": date(2024, 2, 29)}, ["2023-02-29", "2024"]),
        (
            "TIMESTAMP",
            {"2024-03-01 10:00:00": datetime(2024, 3, 1, 10)},
            [
                "2024-02-30 10:00:00",
                "2024-03-01 24:00:00",
                "2024-03-01",
                "0000-01-01 00:00:00",
                "n/a",
            ],
        ),
    ],
)
def test_cast_text_accepts_only_well_formed_values(frame, sql_type, valid, invalid):
    cases = {**valid, **dict.fromkeys(invalid)}
    cast_expr = cast_text_sql("text", to_struct_type(f"value {sql_type}")[0].dataType)
    assert_rows(
        frame("text STRING", [(text,) for text in cases]).selectExpr("text", cast_expr),
        cases.items(),
    )


def test_type_inference_is_lossless(frame):
    cases = {
        ("1", None, "-3"): "bigint",
        ("1", "2.5", "NaN"): "double",
        ("true", "False", None): "boolean",
        ("2024-01-01", None, None): "date",
        ("2024-01-01 00:00:00", None, None): "timestamp",
        ("1", "007", "2"): "string",
        ("1", "+49", "2"): "string",
        ("1", "12345678901234567890", "2"): "string",
        ("1", "x", "2"): "string",
        (None, None, None): "string",
    }
    df = frame(
        ", ".join(f"c{index} STRING" for index in range(len(cases))),
        list(zip(*cases, strict=True)),
    )
    assert [
        field.dataType.simpleString() for field in infer_types(df, df.columns)
    ] == list(cases.values())
