"""Strict JSON parsing.

Spark's JSON functions allow single quotes, ignore content after the first value and can coerce any value to
a string. These expressions accept only complete, standard JSON and never coerce between JSON types.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampType,
)

from brookmill.schemas import type_to_sql
from brookmill.sqltext import literal, quote

# Patterns for an ISO 8601 date and an ISO 8601 timestamp with Z or an offset.
ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
ISO_INSTANT = ISO_DATE + r"T\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
# Requires every string to be terminated and properly escaped. Spark would silently skip a malformed one.
_VALID_STRINGS_PATTERN = (
    r'\A(?:[^"]++|"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+")*+\z'
)
_SENTINEL_FIELD = "__end_of_text"
_PARSED_COLUMN = "__parsed"


def _parse_list(json_sql: str, element_type: str, result_sql: str) -> str:
    """Build SQL that parses `json_sql` as comma-separated objects and returns `result_sql`, or null if malformed.

    The input is wrapped in an array that ends with a sentinel holding the input's hash. The parser reaches the
    sentinel only if the input is complete and has no trailing content. `result_sql` refers to the array as `items`.
    """
    checksum = f"CAST(xxhash64({json_sql}) AS STRING)"
    wrapped = (
        f"""concat('[', {json_sql}, ',{{"{_SENTINEL_FIELD}":"', {checksum}, '"}}]')"""
    )
    parsed = f"from_json({wrapped}, {literal(f'array<{element_type}>')}, {_STRICT_JSON_OPTIONS})"
    is_complete = (
        f"CAST(try_element_at(items, -1)['{_SENTINEL_FIELD}'] AS STRING) = {checksum}"
    )
    has_valid_strings = f"{json_sql} RLIKE {literal(_VALID_STRINGS_PATTERN)}"
    return f"transform(array({parsed}), items -> IF({is_complete} AND {has_valid_strings}, {result_sql}, NULL))[0]"


def _parse_one(json_sql: str, element_type: str) -> str:
    return _parse_list(json_sql, element_type, "IF(size(items) = 2, items[0], NULL)")


def _object_type(fields: Iterable[str]) -> str:
    return f"struct<{', '.join([*fields, f'{_SENTINEL_FIELD} STRING'])}>"


def _variant_object_type(field_names: Iterable[str]) -> str:
    return _object_type(f"{quote(name)} VARIANT" for name in field_names)


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate key in nested objects too. By default Spark discards the whole object."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_blank(column: str) -> Column:
    """Check whether a string column is empty or contains only whitespace."""
    return F.expr(f"NOT {quote(column)} RLIKE {literal(r'\S')}")


def parse_object(column: str, field_names: Iterable[str]) -> Column:
    """Parse a JSON object into a struct of the given fields as variants, followed by an empty sentinel field.

    Return null unless the input is a single complete JSON object.
    """
    return F.expr(_parse_one(quote(column), _variant_object_type(field_names)))


def parse_entries(column: str, value_type: str = "STRING") -> Column:
    """Parse top-level fields into a map, keeping duplicate keys; null unless the input is one complete JSON object."""
    return F.expr(_parse_one(quote(column), f"map<STRING, {value_type}>"))


def parse_document(column: str, field_names: Iterable[str]) -> Column:
    """Parse a JSON object or array of objects into an array of `parse_object` structs, or null if invalid."""
    json_sql = quote(column)
    element_type = _variant_object_type(field_names)
    trimmed = f"btrim({json_sql}, ' \\t\\r\\n')"
    array_body = f"substr({trimmed}, 2, length({trimmed}) - 2)"
    objects = "IF(exists(items, item -> item IS NULL), NULL, slice(items, 1, size(items) - 1))"
    return F.expr(f"""CASE
            WHEN {json_sql} RLIKE {literal(r"\A\s*(\[\s*\]\s*)?\z")} THEN array()
            WHEN startswith({trimmed}, '[') AND endswith({trimmed}, ']') THEN {_parse_list(array_body, element_type, objects)}
            ELSE {_parse_list(json_sql, element_type, f"IF(size(items) = 2, {objects}, NULL)")}
        END""")


def cast_variant_sql(variant_sql: str, data_type: DataType) -> str:
    """Build SQL that casts `variant_sql` to `data_type`, returning null on a type mismatch or out-of-range value."""
    variant_type = f"schema_of_variant({variant_sql})"
    cast_sql = f"try_cast({variant_sql} AS {type_to_sql(data_type)})"
    text_sql = f"try_cast({variant_sql} AS STRING)"
    match data_type:
        case IntegralType():
            is_compatible = f"{variant_type} = 'BIGINT'"
        case FractionalType():
            is_compatible = f"substring_index({variant_type}, '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"
        case StringType() | BooleanType():
            is_compatible = f"{variant_type} = '{data_type.simpleString().upper()}'"
        case DateType():
            is_compatible = f"{text_sql} RLIKE {literal(rf'\A{ISO_DATE}\z')}"
        case TimestampType():
            is_compatible = f"{text_sql} RLIKE {literal(rf'\A{ISO_INSTANT}\z')}"
            with_seconds = f"IF(substr({text_sql}, 17, 1) = ':', {text_sql}, overlay({text_sql}, ':00', 17, 0))"
            cast_sql = f"try_cast({with_seconds} AS TIMESTAMP)"
        case _:
            is_compatible = f"NOT is_variant_null({variant_sql})"
    return f"IF({is_compatible}, {cast_sql}, NULL)"


def with_json_fields(
    df: DataFrame, column: str, paths: Mapping[str, str], *, readable: str | None = None
) -> DataFrame:
    """Add a string column per entry in `paths`, such as `{"country": "address.country"}`, parsing `column` once.

    Field names are case-sensitive. Strings are decoded and other values remain JSON text. A column is null if its
    field is missing or null, or if the input is not a single complete JSON object. If given, `readable` names an
    extra boolean column indicating whether parsing succeeded.
    """
    path_parts = {name: path.split(".") for name, path in paths.items()}
    parsed = _parse_one(
        quote(column), _object_type(_text_fields(list(path_parts.values())))
    )
    columns = {
        name: F.expr(".".join([_PARSED_COLUMN, *map(quote, path)]))
        for name, path in path_parts.items()
    }
    if readable:
        columns[readable] = F.expr(f"{_PARSED_COLUMN} IS NOT NULL")
    return (
        df.withColumn(_PARSED_COLUMN, F.expr(parsed))
        .withColumns(columns)
        .drop(_PARSED_COLUMN)
    )


def _text_fields(paths: list[list[str]]) -> list[str]:
    """Return the DDL field definitions for the minimal struct with a string at each path."""
    children: dict[str, list[list[str]]] = {}
    for first, *rest in paths:
        children.setdefault(first, []).append(rest)
    fields = []
    for name, subpaths in children.items():
        if any(subpaths) and not all(subpaths):
            raise ValueError(
                f"Field {name} cannot be read both as a whole and by its parts in one pass."
            )
        field_type = (
            f"struct<{', '.join(_text_fields(subpaths))}>"
            if any(subpaths)
            else "STRING"
        )
        fields.append(f"{quote(name)} {field_type}")
    return fields
