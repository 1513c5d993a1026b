"""Edge-case rows for every dataset: ties, nulls, duplicates, extreme values and gaps between batches.

All names, addresses and malformed strings are synthetic test data.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from pathlib import Path

from brookmill.plans.datasets import SCHEMAS
from tests.helpers import write_parquet

_START_TIME = datetime(2024, 1, 1, tzinfo=UTC)
_LARGE_INT = 2**40


def _make_timestamp(day: float, microseconds: int = 0) -> datetime:
    return _START_TIME + timedelta(days=day, microseconds=microseconds)


def _epoch_seconds(day: float, offset_seconds: int = 0) -> int:
    return int(_make_timestamp(day).timestamp()) + offset_seconds


def _book_item(
    book_id: int | None, quantity: int | None = 1, subtotal: float | None = 5.0
) -> dict:
    return {"book_id": book_id, "quantity": quantity, "subtotal": subtotal}


def _file_line_rows(files: dict[tuple[str, int], list[str]]) -> list[tuple]:
    return [
        (name, n, line, batch)
        for (name, batch), lines in files.items()
        for n, line in enumerate(lines, 1)
    ][::-1]


EDGE_CASE_ROWS = {
    "order_feed": [
        (1, None, 1, 0, 0.0, [], 1),
        *[(2, _epoch_seconds(20), 1, 2, 10.0, [_book_item(1), _book_item(2)], 2)] * 2,
        (
            3,
            _epoch_seconds(31, -1),
            2,
            3,
            10.004,
            [_book_item(1), None, _book_item(1), _book_item(None, None, None)],
            2,
        ),
        (3, None, None, None, None, None, 2),
        (None, _epoch_seconds(24, -1), 3, -1, -5.0, [_book_item(99, -1, -5.0)], 4),
        (4, _epoch_seconds(24, -2), _LARGE_INT, 1, 5.006, [_book_item(_LARGE_INT)], 4),
        (2, _epoch_seconds(40), 2, 2, 7.0, [_book_item(3), _book_item(4, 0, 2.0)], 7),
        (5, _epoch_seconds(10) * 1000, 4, 1, 5.0, [None], 7),
        (6, 0, 5, 2, 10.0, [_book_item(2), _book_item(3)], 7),
        (7, -1, 5, 1, None, [_book_item(5, 1, None)], 7),
        (
            4,
            _epoch_seconds(179.5),
            _LARGE_INT,
            1,
            5.0,
            [_book_item(_LARGE_INT), _book_item(1)],
            10,
        ),
        (_LARGE_INT, _epoch_seconds(180), 1, 1, 5.0, [_book_item(3)], 10),
    ],
    "customer_profiles": [
        (
            1,
            " A@x.example ",
            '{"first_name": "\\u00c5se ", "address": {"country": "Old"}}',
            _make_timestamp(1),
            1,
        ),
        (
            1,
            "b@x.example",
            '{"address": {"country": "New"},\n "last_name": ""}',
            _make_timestamp(9, 1),
            7,
        ),
        (2, "B@X.example", '{"address": {"country": "Tie"}}', _make_timestamp(2), 2),
        (2, "z@@x", '{"address": {"country": "Tie too"', _make_timestamp(2), 4),
        *[(3, "a@x.example", "free text", None, 2)] * 2,
        (
            3,
            "é@x.example",
            '{"address": "1 Row", "First_Name": "Case"}',
            _make_timestamp(1),
            10,
        ),
        (4, "É@x.example", "", None, 7),
        (6, "@", "[]", _make_timestamp(3), 7),
        (None, "b@x.example", None, _make_timestamp(3), 1),
        (
            7,
            None,
            '{"first_name": 12, "address": {"country": null}}',
            _make_timestamp(3),
            1,
        ),
    ],
    "book_changes": [
        (1, 'A; "b"\\\nc', "Ann", "Poetry", 5.0, "INSERT", _make_timestamp(0), 1),
        (1, "Same price", "ann", None, 5.0, "UPDATE", _make_timestamp(20), 2),
        (1, "Too late by a hair", "Ann", None, None, None, _make_timestamp(20, 1), 7),
        (1, "Late", "Ann", "Poetry", 4.0, "UPDATE", _make_timestamp(10), 10),
        (2, "Gone", "Bo", "Law", 1e-7, "INSERT", _make_timestamp(0), 1),
        (2, "Loses to the delete", "Bo", "Law", 9.0, "UPDATE", _make_timestamp(5), 2),
        (2, None, None, None, None, "DELETE", _make_timestamp(5), 4),
        (2, "Stale", "Bo", "Law", 2.0, "UPDATE", _make_timestamp(4), 7),
        (3, None, None, None, None, "DELETE", _make_timestamp(1), 1),
        *[(3, "null", None, "", 1e21, "delete", _make_timestamp(2), 7)] * 2,
        (_LARGE_INT, "～", " Cy", "Law", 1.0, "UPDATE", _make_timestamp(3), 2),
        (_LARGE_INT, "🙂", "", "Law", 1.0, "TRUNCATE", _make_timestamp(3), 7),
        (4, "Timeless", "Di", "Law", 1.0, "INSERT", None, 2),
        (None, "Keyless", "Di", "Law", 1.0, "INSERT", _make_timestamp(1), 2),
    ],
    "book_catalog": [
        *[(1, ' A; "b"\\\n\nc\\', "Ann", "#Poetry", 5.0, 2)] * 2,
        (None, "", "Nobody", None, float("nan"), 2),
        (_LARGE_INT, "a\r\nb\rc", " Ann", "\u00a0", float("-inf"), 7),
        (None, None, None, None, None, 7),
        (2, '"', "", "null", 1e21, 10),
    ],
    "user_changes": [
        (1, "Early", "A", "INSERT", 5, 1),
        (2, "Kept", None, None, 11, 2),
        (2, "Kept", "B", "delete", 11, 7),
        (3, None, None, "DELETE", 20, 2),
        (3, "Stale", "C", "UPDATE", 15, 7),
        (4, "At the truncate", "D", "INSERT", 10, 10),
        (None, None, None, "TRUNCATE", 10, 7),
        (2, None, None, "TRUNCATE", 3, 10),
        (None, None, None, "TRUNCATE", None, 10),
        (5, "e\u0301🙂 ", "E", "INSERT", None, 2),
    ],
    "sales_csv": _file_line_rows(
        {
            ("a b+.csv", 2): [
                "sale_id,book_id,customer_id,quantity,sale_date",
                "+1,007,-3,2147483647,2024-02-29 23:59:59",
                "",
                "  ",
                "2,K1, 3,2147483648,2024-02-30 10:00:00,surplus",
                '"3"',
            ],
            ("closed.csv", 4): ["sale_id,book_id,customer_id,quantity,sale_date"],
            ("é[1]%.csv", 7): [
                "channel,customer_id,book_id,sale_id,quantity,sale_date",
                '" x, ""y"" \\",1,2,3,1.5,n/a',
                "channel,customer_id,book_id,sale_id,quantity,sale_date",
                "#tag,,,,,",
            ],
        }
    ),
    "sales_json": _file_line_rows(
        {
            ("a b+.json", 2): [
                ' {"sale_date":"2024-03-01T01:00:00+02:00","sale_id":-1,"quantity":2} ',
                "",
                " \t",
                '{"sale_id":"1","book_id":2.0,"Quantity":3}',
                '{"sale_id":1,"quantity":2147483648',
            ],
            ("b.json", 7): [
                '{"channel":"","discount":0,"quantity":2147483648}',
                "[1]",
                '{"sale_id":1} x',
            ],
            ("c.json", 10): [
                '{"channel":"k \\"n\\"","discount":0.25,"sale_date":"2024-02-30T10:00:00Z"}',
                "{}",
            ],
        }
    ),
    "sales_repairs": [
        ("b.json", "[1]", '{"sale_id":"still text"}', 2),
        ("b.json", "[1]", '{"sale_id":9,"note":{"a":1,"a":2}}', 7),
        *[("b.json", "[1]", '{"sale_id":"x","sale_id":8}', 7)] * 2,
        ("b.json", '{"sale_id":1} x', "", 2),
        ("a b+.json", '{"sale_id":1,"quantity":2147483648', '{"quantity":2}', 4),
        ("a b+.json", '{"sale_id":1,"quantity":2147483648', '{"quantity":1}', 10),
        ("c.json", "{}", '{"sale_id":7}', 10),
        (None, "[1]", "{}", 1),
        ("c.json", None, None, 1),
    ],
    "book_change_lines": _file_line_rows(
        {
            ("early.json", 2): [
                '{"book_id":1,"row_time":"2024-01-02T00:00:00Z","title":7,"price":5,"Publisher":"Other"}',
                '{"book_id":2,"row_time":"2024-01-05T00:00:00Z","row_status":"DELETE"}',
                '{"book_id":"3","row_time":"2024-01-05T00:00:00Z"}',
                " ",
                '{"book_id":4,"title":"cut',
            ],
            ("wider.json", 7): [
                '{"edition":9,"book_id":1,"row_time":"2024-01-03T02:00:00+02:00","publisher":"A","price":0.25}',
                ' {"edition":2,"book_id":1,"row_time":"2024-01-03T00:00:00Z","publisher":"B","price":0.25} ',
                '{"book_id":2,"row_time":"2024-01-04T00:00:00Z","title":"Stale","price":12345678.9}',
            ],
            ("widest.json", 10): [
                '{"book_id":5,"row_time":"2024-01-01T00:00:00Z","edition":1,"edition":1.5,"price":"n/a"}',
                '{"book_id":6,"row_time":"2024-02-30T00:00:00Z","edition":"2nd","title":"x","title":null}',
                '{"size":{"h":2.5,"w":3},"tags":["é",null],"stock_code":9007199254740993}',
                '{"size":{"h":2,"w":null},"tags":[],"source_file":"mine","":1}',
                "{}",
            ],
        }
    ),
    "iot_devices": [
        (1, "", 1, 1, 1.0),
        (1, None, 2, 2, 2.0),
        *[(2, "b", -1, 9, 3.0)] * 2,
        (None,) * 5,
        (9, "x", 0, 0, 0.0),
    ],
    "iot_updates": [
        (1, "a", 5, 5, 5.0, 2),
        (1, "b", None, 5, None, 2),
        (1, "older", 7, None, 7.0, 7),
        (2, None, 8, 8, 8.0, 4),
        (2, "frozen out", 9, 1, 9.0, 7),
        (_LARGE_INT, "new", 1, 2, 1.0, 2),
        (_LARGE_INT, "renamed", 1, 1, 1.0, 10),
        *[(None, "keyless", 1, 1, 1.0, 4)] * 2,
    ],
    "iot_files": [
        (
            "a b/w+1/é %41.json",
            '[\r\n {"device_id": 1, "humidity": "x", "reading_value": 3},\n {"device_name": 5}]',
            2,
        ),
        ("a b/w+1/one.json", '{"device_id": 1.5, "device_name": ""}', 7),
        ("k=v/cut.json", '[{"device_id": 1},', 7),
        ("k=v/none.json", "[]", 2),
        ("empty.json", "", 2),
        ("_k=v/hidden.json", "{}", 7),
        ("a b/.draft.json", "{}", 10),
        ("notes [1].txt", "19 °C\r\n", 10),
    ],
    "employees": [
        *[(1, " Ann", 2150.0, 1)] * 2,
        (None, None, None, 2),
        (_LARGE_INT, "", float("nan"), 7),
        (2, "🙂", 0.0, 10),
    ],
    "nested_data": [
        (2**63 - 1, [2**31 - 1, None, -1], [[1, -1, None], None, []]),
        (0, [], []),
        (1, None, None),
    ],
}


def write_edge_case_datasets(output_dir: Path) -> str:
    for name, rows in EDGE_CASE_ROWS.items():
        write_parquet(output_dir / f"{name}.parquet", SCHEMAS[name], rows)
    return str(output_dir)
