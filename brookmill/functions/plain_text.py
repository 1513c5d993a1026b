"""Strict casting and type inference for delimited text fields.

Depending on session settings, a plain cast would accept `1.5` or ` 1` as an integer and a bare year as a timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from brookmill.schemas import type_to_sql
from brookmill.sqltext import literal, quote

# Accepted format for each type. Timestamps are UTC.
INTEGER = r"[+-]?\d+"
NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity"
BOOLEAN = r"(?i)true|false"
DATE = r"(?!0000)\d{4}-\d\d-\d\d"
TIME = DATE + r" \d\d:\d\d:\d\d"

# Values that would not round-trip through a numeric type, such as postal codes, phone numbers and very long IDs.
_NUMERIC_CODE_PATTERN = r"\+.*|-?0\d.*|-?\d{19,}"

_INFERRED_TYPES = (LongType(), DoubleType(), BooleanType(), DateType(), TimestampType())


def _matches(text_sql: str, pattern: str) -> str:
    return f"{text_sql} RLIKE {literal(rf'\A(?:{pattern})\z')}"


def cast_text_sql(text_sql: str, data_type: DataType) -> str:
    """Build SQL that casts `text_sql` to `data_type`, returning null for malformed or out-of-range values."""
    cast_sql = f"try_cast({text_sql} AS {type_to_sql(data_type)})"
    match data_type:
        case IntegralType():
            pattern = INTEGER
        case FractionalType():
            pattern = NUMBER
        case BooleanType():
            pattern = BOOLEAN
        case DateType():
            pattern = DATE
        case TimestampType():
            pattern = TIME
            cast_sql = f"try_cast({text_sql} || 'Z' AS TIMESTAMP)"
        case _:
            return cast_sql
    return f"IF({_matches(text_sql, pattern)}, {cast_sql}, NULL)"


def format_value_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL that formats `value_sql` as a canonical string, regardless of the session time zone."""
    if isinstance(data_type, TimestampType):
        value_sql = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds({value_sql}))"
    return f"CAST({value_sql} AS STRING)"


def infer_types(df: DataFrame, columns: Sequence[str]) -> StructType:
    """Infer the narrowest lossless type for each given string column in a single pass over all rows.

    Integers are inferred as 64-bit so that values in later files also fit. All-null columns remain strings.
    """
    if not columns:
        return StructType()
    cast_checks = [
        f"array({', '.join(f'bool_and({_is_lossless_cast_sql(quote(name), dtype)})' for dtype in _INFERRED_TYPES)})"
        for name in columns
    ]
    fields = []
    for name, results in zip(columns, df.selectExpr(*cast_checks).first(), strict=True):
        candidate_types = (
            dtype
            for dtype, is_lossless in zip(_INFERRED_TYPES, results, strict=True)
            if is_lossless
        )
        fields.append(StructField(name, next(candidate_types, StringType())))
    return StructType(fields)


def _is_lossless_cast_sql(text_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, LongType):
        is_lossless = (
            f"CAST({cast_text_sql(text_sql, data_type)} AS STRING) <=> {text_sql}"
        )
    elif isinstance(data_type, DoubleType):
        is_lossless = f"{_matches(text_sql, NUMBER)} AND NOT {_matches(text_sql, _NUMERIC_CODE_PATTERN)}"
    else:
        is_lossless = f"{cast_text_sql(text_sql, data_type)} IS NOT NULL"
    return f"IF({text_sql} IS NULL, NULL, {is_lossless})"
