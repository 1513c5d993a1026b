"""Lossless JSON Lines ingestion with schema inference and schema evolution.

A column is added when a field is first seen, and its type never changes. Lines that cannot be parsed losslessly are
also stored verbatim in `_rescued`: malformed JSON, type mismatches, precision loss, or fields missing from the schema.
`read_fields` combines parsed and rescued data, so its result does not depend on how files were batched into loads.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import count
from typing import Literal

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from brookmill.functions.json_text import (
    allow_duplicate_keys,
    is_blank,
    parse_entries,
    parse_object,
    cast_variant_sql,
)
from brookmill.schemas import (
    Schema,
    to_struct_type,
    fields_to_ddl,
    reconcile_inferred_type,
    type_to_sql,
)
from brookmill.session import create_small_df
from brookmill.sources.files import (
    MICRO_BATCH_COLUMN,
    RESCUED_COLUMN,
    SOURCE_FILE_COLUMN,
    TEXT_LINES,
    FileFormat,
)
from brookmill.sqltext import literal, quote, quote_all

# Past this limit, field names are probably dynamic keys. Their values remain in the rescued data.
MAX_COLUMNS = 1_000

_METADATA_COLUMNS = (RESCUED_COLUMN, SOURCE_FILE_COLUMN, MICRO_BATCH_COLUMN)
# Spark column names are case-insensitive, so a colliding name gets a numeric suffix, e.g. `Title~2`.
_NUMERIC_SUFFIX_PATTERN = re.compile(r"~\d+\Z")
_MAX_TYPE_LENGTH = 10_000
# Sample size for inferring an initial schema when no columns are known. All other lines are validated against it.
_SAMPLE_LINES = 200

# Patterns for the JSON values that round-trip through each column type, ignoring trailing zeros.
_WHITESPACE_PATTERN = r"[ \t\r]*+"
_UNICODE_ESCAPE_PATTERN = (
    r"\\u(?i:(?!d[89a-f])|d[89ab]\p{XDigit}{2}(?-i:\\u)(?=d[c-f]))\p{XDigit}{4}"
)
_STRING_PATTERN = rf'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|{_UNICODE_ESCAPE_PATTERN})*+"'
_INTEGER_PART_PATTERN = r"-?(?:0(?!\.000)|[1-9]\d{0,6})"
_LOSSLESS_VALUE_PATTERNS = {
    "string": _STRING_PATTERN,
    "boolean": "true|false",
    "int": r"-?(?:0|[1-9]\d{0,8})",
    "bigint": r"-?(?:0|[1-8]\d{0,18}+|9\d{0,17}+)",
    "double": rf"{_INTEGER_PART_PATTERN}(?:\.\d{{1,8}}+)?",
    "variant": rf"{_STRING_PATTERN}|true|false|-?(?:0|[1-9]\d{{0,18}}+)(?:\.\d{{1,18}}+)?",
}
_LOSSLESS_TEXT_PATTERN = rf"{_STRING_PATTERN}|true|false|{_INTEGER_PART_PATTERN}\.(?:\d{{0,7}}[1-9]|0)|0|-?[1-9]\d{{0,99}}+"


@dataclass(frozen=True)
class JsonLines:
    """File format with one JSON object per line. Keys are case-sensitive, and duplicate keys keep the last value.

    Attributes:
        found_as: how new fields are typed. `typed` infers a type, `text` stores every value as a string, and
            `variant` preserves each value's own type.
        declared: columns with an explicit type. Values of a different type are null in these columns.
        expected: schema hints, used when the first files have no value or only a narrower type, such as integers.
        options: options for Spark's text reader.
    """

    found_as: Literal["typed", "text", "variant"] = "typed"
    declared: Schema | None = None
    expected: Schema | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def line_format(self) -> FileFormat:
        return TEXT_LINES.with_options(**self.options)

    def read(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        known_schema: StructType | None = None,
    ) -> DataFrame:
        """Read one row per non-blank line, with the known columns, any new fields, `_rescued` and `source_file`."""
        lines_df = filter_non_blank_lines(self.line_format.read(spark, paths))
        return self.parse(lines_df, self.columns_for(lines_df, known_schema or []))

    def columns_for(
        self, lines_df: DataFrame, known_schema: Iterable[StructField]
    ) -> list[StructField]:
        """Return the columns of `known_schema`, followed by any new fields with a non-null value in `lines_df`.

        Lines that already match the schema cannot add fields, so only the remaining lines are parsed.
        """
        columns = _add_missing_columns(
            _record_columns(known_schema), to_struct_type(self.declared or StructType())
        )
        if columns:
            inference_df = lines_df.filter(~self._fits(columns))
        else:
            sample_df = create_small_df(
                lines_df.sparkSession,
                map(Row.asDict, lines_df.take(_SAMPLE_LINES)),
                "value STRING",
            )
            sample_columns = _add_missing_columns(
                [], self._new_fields(sample_df, []).values()
            )
            inference_df = (
                lines_df.filter(~self._fits(sample_columns))
                .select("value")
                .union(sample_df)
            )
        new_fields = self._new_fields(inference_df, columns)
        for hint in to_struct_type(self.expected or StructType()):
            inferred_type = new_fields.pop(hint.name, hint).dataType
            columns = _add_missing_columns(
                columns,
                [
                    StructField(
                        hint.name, reconcile_inferred_type(inferred_type, hint.dataType)
                    )
                ],
            )
        return _add_missing_columns(columns, new_fields.values())

    def parse(self, lines_df: DataFrame, schema: Iterable[StructField]) -> DataFrame:
        """Parse the output of `filter_non_blank_lines` into the columns of `schema`, `_rescued` and `source_file`.

        Lines that match the schema go directly to Spark's JSON parser. Only the rest are validated field by field.
        """
        columns = _record_columns(schema)
        if not columns:
            return lines_df.selectExpr(f"value AS {RESCUED_COLUMN}", SOURCE_FILE_COLUMN)
        parse_types = [
            column.dataType if _is_read_directly(column) else VariantType()
            for column in columns
        ]
        json_schema = StructType(
            [
                StructField(get_json_field_name(column.name), data_type)
                for column, data_type in zip(columns, parse_types)
            ]
        )
        direct = F.when(
            F.col("__fits"),
            F.from_json("value", json_schema).cast(
                _positional_struct_type(parse_types)
            ),
        )
        checked = F.when(~F.col("__fits"), _parse_variants("value", json_schema.names))

        select_exprs, lossless_conditions = [], ["__fits"]
        for index, column in enumerate(columns):
            fast_expr = f"__direct._{index}"
            slow_expr = f"__checked._{index}"
            if not _is_read_directly(column):
                lossless_conditions.append(
                    f"(nvl(to_json({fast_expr}), 'null') = 'null' OR {_cast_variant(fast_expr, column)} IS NOT NULL)"
                )
                fast_expr = _cast_variant(fast_expr, column)
            slow_expr = (
                _variant_to_text(slow_expr)
                if self._takes_any_value(column)
                else _cast_variant(slow_expr, column)
            )
            select_exprs.append(
                f"IF(__fits, {fast_expr}, {slow_expr}) AS {quote(column.name)}"
            )
        # Generators prevent Spark from inlining these expensive expressions at every reference.
        return (
            lines_df.withColumn("__fits", F.explode(F.array(self._fits(columns))))
            .select(
                "*",
                F.inline(
                    F.array(
                        F.struct(direct.alias("__direct"), checked.alias("__checked"))
                    )
                ),
            )
            .selectExpr(
                *select_exprs,
                f"IF({' AND '.join(lossless_conditions)}, NULL, value) AS {RESCUED_COLUMN}",
                SOURCE_FILE_COLUMN,
            )
        )

    def _new_fields(
        self, lines_df: DataFrame, columns: list[StructField]
    ) -> dict[str, StructField]:
        """Infer new non-null fields in source order, keeping the most frequent if `MAX_COLUMNS` would be exceeded."""
        max_new_columns = max(MAX_COLUMNS - len(columns), 0)
        type_expr = {
            "typed": "schema_of_variant_agg(content)",
            "text": "'STRING'",
            "variant": "'VARIANT'",
        }[self.found_as]
        field_stats = (
            lines_df.select(
                F.posexplode(parse_entries("value", "VARIANT")).alias(
                    "place", "name", "content"
                )
            )
            .filter(_needs_a_column(F.col("name"), F.col("content"), columns))
            .groupBy("name")
            .agg(
                F.expr("count(1) AS lines"),
                F.expr("max(place) AS place"),
                F.expr(f"{type_expr} AS kind"),
            )
            .orderBy(F.desc("lines"), "name")
            .take(max_new_columns + 1)
        )
        cutoff_count = (
            field_stats[max_new_columns].lines
            if len(field_stats) > max_new_columns
            else 0
        )
        # When names differ only in case, the most frequent must sort first to get the unsuffixed column name.
        positions = {row.name.lower(): row.place for row in reversed(field_stats)}
        sorted_fields = sorted(
            (row for row in field_stats if row.lines > cutoff_count),
            key=lambda row: positions[row.name.lower()],
        )
        return {
            row.name: StructField(row.name, _column_type(row.kind))
            for row in sorted_fields
        }

    def _fits(self, columns: list[StructField]) -> Column:
        """Check whether `value` is a single JSON object that can be parsed losslessly into `columns`."""

        def get_value_pattern(column: StructField) -> str:
            if self._takes_any_value(column):
                return _LOSSLESS_TEXT_PATTERN
            return _lossless_value_pattern(
                column.dataType if _is_read_directly(column) else VariantType()
            )

        record_pattern = _object_pattern(
            {
                get_json_field_name(column.name): f"{get_value_pattern(column)}|null"
                for column in columns
            }
        )
        return F.col("value").rlike(
            rf"\A{_WHITESPACE_PATTERN}{record_pattern}{_WHITESPACE_PATTERN}\z"
        )

    def _takes_any_value(self, column: StructField) -> bool:
        return self.found_as == "text" and column.dataType == StringType()


def filter_non_blank_lines(lines_df: DataFrame) -> DataFrame:
    """Drop rows with a blank `value` and configure the session to allow duplicate keys for `JsonLines` parsing."""
    allow_duplicate_keys(lines_df.sparkSession)
    return lines_df.filter(~is_blank("value"))


def has_new_field(schema: Iterable[StructField]) -> Column:
    """Check whether a row parsed with `schema` has a non-null rescued field that is missing from the schema."""
    entries = F.map_entries(parse_entries(RESCUED_COLUMN, "VARIANT"))
    is_new = F.exists(
        entries,
        lambda entry: _needs_a_column(
            entry["key"], entry["value"], _record_columns(schema)
        ),
    )
    return F.col(RESCUED_COLUMN).isNotNull() & is_new


def get_json_field_name(column_name: str) -> str:
    """Return a column's source JSON field name by stripping any numeric collision suffix."""
    return _NUMERIC_SUFFIX_PATTERN.sub("", column_name)


def read_fields(df: DataFrame, schema: Schema, keep: Sequence[str] = ()) -> DataFrame:
    """Select the `schema` fields and `keep` columns from batch or streaming `JsonLines` output with types preserved.

    Each value is read from its column, falling back to the rescued line. Values of a different type become null.
    """
    allow_duplicate_keys(df.sparkSession)
    target_schema = to_struct_type(schema)
    if RESCUED_COLUMN not in df.columns:
        df = df.withColumn(RESCUED_COLUMN, F.lit(None).cast("string"))
    source_columns = {
        get_json_field_name(column.name): column
        for column in _record_columns(df.schema)
    }
    mismatched_columns = [
        source_columns[target.name]
        for target in target_schema
        if source_columns.get(target.name, target).dataType != target.dataType
    ]
    select_exprs = []
    for index, target in enumerate(target_schema):
        column = source_columns.get(target.name)
        source_expr = (
            quote(column.name)
            if column and column not in mismatched_columns
            else "NULL"
        )
        select_exprs.append(
            f"coalesce({source_expr}, {_cast_variant(f'__fields._{index}', target)}) AS {quote(target.name)}"
        )
    return (
        df.selectExpr(
            "*", f"explode(array({_json_line_sql(mismatched_columns)})) AS __line"
        )
        .withColumn(
            "__fields",
            F.explode(F.array(_parse_variants("__line", target_schema.names))),
        )
        .selectExpr(*select_exprs, *quote_all(keep))
    )


def value_counts(df: DataFrame) -> DataFrame:
    """Return the `row_count` per `field_name` and string `value` for a DataFrame loaded by `JsonLines`.

    Malformed lines are counted under a null field name, with the raw line as the value.
    """
    allow_duplicate_keys(df.sparkSession)
    is_last_occurrence = (
        "size(names) - array_position(reverse(names), field_name) = place"
    )
    return (
        df.selectExpr(
            f"explode(array({_json_line_sql(_record_columns(df.schema))})) AS line"
        )
        .withColumn("entries", F.explode(F.array(parse_entries("line", "VARIANT"))))
        .selectExpr(
            "line",
            "map_keys(entries) AS names",
            "posexplode_outer(entries) AS (place, field_name, content)",
        )
        .filter(
            f"names IS NULL OR (NOT is_variant_null(content) AND {is_last_occurrence})"
        )
        .groupBy(
            "field_name",
            F.expr(f"IF(names IS NULL, line, {_variant_to_text('content')}) AS value"),
        )
        .agg(F.expr("count(1) AS row_count"))
    )


def _record_columns(schema: Iterable[StructField]) -> list[StructField]:
    return [column for column in schema if column.name not in _METADATA_COLUMNS]


def _needs_a_column(name: Column, value: Column, columns: list[StructField]) -> Column:
    """Check whether a field is new and non-null. Empty names and the reserved `__` prefix are excluded."""
    is_excluded = name.isin(
        [get_json_field_name(column.name) for column in columns] + [""]
    ) | name.startswith("__")
    return ~is_excluded & ~F.is_variant_null(value)


def _add_missing_columns(
    columns: list[StructField], fields: Iterable[StructField]
) -> list[StructField]:
    """Return `columns` plus a uniquely named column for each JSON field in `fields` that is missing."""
    columns, existing_fields = list(columns), {
        get_json_field_name(column.name) for column in columns
    }
    used_names = {*_METADATA_COLUMNS, *(column.name.lower() for column in columns)}
    for json_field in fields:
        if json_field.name not in existing_fields:
            candidates = (
                f"{json_field.name}~{suffix}" if suffix > 1 else json_field.name
                for suffix in count(1)
            )
            name = next(
                name
                for name in candidates
                if name.lower() not in used_names
                and get_json_field_name(name) == json_field.name
            )
            columns.append(StructField(name, json_field.dataType))
            used_names.add(name.lower())
    return columns


def _column_type(variant_schema: str) -> DataType:
    """Convert `schema_of_variant` output to a column type, falling back to variant for types Parquet cannot store."""
    if len(variant_schema) > _MAX_TYPE_LENGTH:
        return VariantType()
    type_mapping = {"OBJECT": "STRUCT", "DECIMAL": "DOUBLE"}
    ddl = re.sub(
        r"`[^`]*`|\b(OBJECT)(?=<)|\b(DECIMAL)\([\d,]+\)",
        lambda m: type_mapping.get(m[1] or m[2], m[0]),
        variant_schema,
    )

    def to_parquet_compatible(data_type: DataType) -> DataType:
        match data_type:
            case ArrayType():
                return ArrayType(to_parquet_compatible(data_type.elementType))
            case StructType() if (
                0
                < len({name.lower() for name in data_type.names} - {""})
                == len(data_type)
            ):
                return StructType(
                    [
                        StructField(f.name, to_parquet_compatible(f.dataType))
                        for f in data_type
                    ]
                )
            case StructType() | NullType():
                return VariantType()
        return data_type

    return to_parquet_compatible(to_struct_type(f"value {ddl}")[0].dataType)


def _is_read_directly(column: StructField) -> bool:
    return (
        isinstance(column.dataType, ArrayType | StructType)
        or column.dataType.simpleString() in _LOSSLESS_VALUE_PATTERNS
    )


def _lossless_value_pattern(data_type: DataType) -> str:
    match data_type:
        case ArrayType():
            return _list_pattern(
                r"\[", f"{_lossless_value_pattern(data_type.elementType)}|null", r"\]"
            )
        case StructType():
            return _object_pattern(
                {f.name: _lossless_value_pattern(f.dataType) for f in data_type}
            )
    return _LOSSLESS_VALUE_PATTERNS.get(data_type.simpleString(), "(?!)")


def _object_pattern(value_patterns: Mapping[str, str]) -> str:
    escaped_names = (
        re.escape(json.dumps(name, ensure_ascii=False)) for name in value_patterns
    )
    members = (
        f"{name}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?:{pattern})"
        for name, pattern in zip(escaped_names, value_patterns.values())
    )
    return _list_pattern(r"\{", "|".join(members) or "(?!)", r"\}")


def _list_pattern(opening: str, item: str, closing: str) -> str:
    return f"{opening}{_WHITESPACE_PATTERN}(?:(?:{item}){_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}(?!{closing})|(?={closing})))*+{closing}"


def _positional_struct_type(data_types: Sequence[DataType]) -> str:
    """Build a struct type with positional fields (`_0`, `_1`, ...), since SQL identifiers are case-insensitive."""
    return f"struct<{fields_to_ddl(StructField(f'_{index}', data_type) for index, data_type in enumerate(data_types))}>"


def _parse_variants(line_column: str, field_names: Sequence[str]) -> Column:
    parsed = parse_object(line_column, field_names).cast(
        _positional_struct_type([VariantType()] * len(field_names) + [StringType()])
    )
    return F.when(F.col(line_column).isNotNull(), parsed)


def _cast_variant(variant: str, column: StructField) -> str:
    if isinstance(column.dataType, ArrayType | StructType):
        return f"""from_json('{{"v":' || to_json({variant}) || '}}', {literal(f"v {type_to_sql(column.dataType)}")}).v"""
    return cast_variant_sql(variant, column.dataType)


def _variant_to_text(variant: str) -> str:
    return f"nvl({cast_variant_sql(variant, StringType())}, nullif(to_json({variant}), 'null'))"


def _json_line_sql(columns: Sequence[StructField]) -> str:
    """Build a SQL expression that returns the rescued line, falling back to `columns` serialized as JSON."""
    members = ", ".join(
        f"{literal(get_json_field_name(column.name))}, {quote(column.name)}"
        for column in columns
    )
    return (
        f"nvl({RESCUED_COLUMN}, to_json(named_struct({members})))"
        if columns
        else RESCUED_COLUMN
    )
