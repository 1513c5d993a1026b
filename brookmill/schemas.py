"""Utilities for parsing, merging and applying schemas."""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from brookmill.sqltext import quote

Schema = StructType | str


def to_struct_type(schema: Schema) -> StructType:
    """Parse a DDL string such as `"id BIGINT, name STRING"`, or return a `StructType` unchanged."""
    return (
        schema
        if isinstance(schema, StructType)
        else StructType(list(_parse_columns(schema)))
    )


@lru_cache(maxsize=256)
def _parse_columns(definitions: str) -> tuple[StructField, ...]:
    return tuple(StructType.fromDDL(definitions).fields)


def type_to_sql(data_type: DataType) -> str:
    """Format a data type as SQL, with nested field names quoted and all fields nullable."""
    if isinstance(data_type, StructType):
        return f"struct<{fields_to_ddl(data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{type_to_sql(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return (
            f"map<{type_to_sql(data_type.keyType)}, {type_to_sql(data_type.valueType)}>"
        )
    return data_type.simpleString()


def fields_to_ddl(fields: Iterable[StructField]) -> str:
    """Serialize fields to DDL, the format used to persist schemas. This is the inverse of `to_struct_type`."""
    return ", ".join(
        f"{quote(field.name)} {type_to_sql(field.dataType)}" for field in fields
    )


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Recursively append new fields from `incoming` to `existing`. Existing fields keep their types.

    Field names are matched case-insensitively, as in Spark.
    """
    unmatched = {field.name.lower(): field for field in incoming}
    fields = []
    for field in existing:
        incoming_field = unmatched.pop(field.name.lower(), field)
        fields.append(
            StructField(
                field.name, _merge_types(field.dataType, incoming_field.dataType)
            )
        )
    return StructType(
        fields
        + [StructField(field.name, field.dataType) for field in unmatched.values()]
    )


def _merge_types(existing: DataType, incoming: DataType) -> DataType:
    if isinstance(existing, StructType) and isinstance(incoming, StructType):
        return merge_schemas(existing, incoming)
    if isinstance(existing, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(_merge_types(existing.elementType, incoming.elementType))
    return existing


def reconcile_inferred_type(inferred: DataType, expected: DataType) -> DataType:
    """Return `inferred`, using `expected` for missing fields, variants and integral-to-fractional widening."""
    match inferred, expected:
        case StructType(), StructType():
            inferred_fields = {field.name.lower(): field for field in inferred}
            pairs = (
                (inferred_fields.get(field.name.lower(), field), field)
                for field in merge_schemas(expected, inferred)
            )
            return StructType(
                [
                    StructField(
                        source.name,
                        reconcile_inferred_type(source.dataType, target.dataType),
                    )
                    for source, target in pairs
                ]
            )
        case ArrayType(), ArrayType():
            return ArrayType(
                reconcile_inferred_type(inferred.elementType, expected.elementType)
            )
        case (IntegralType(), FractionalType()) | (VariantType(), _):
            return expected
    return inferred


def conform_to_schema(
    df: DataFrame, schema: Schema, *, keep_others: bool = False
) -> DataFrame:
    """Conform `df` to `schema`, matching columns and nested fields by name.

    Atomic columns, including strings, are cast to the target type. Failed casts and missing columns become null.
    """
    target_schema = to_struct_type(schema)
    if keep_others:
        target_schema = merge_schemas(target_schema, df.schema)
    atomic_types = {
        field.name: type_to_sql(field.dataType)
        for field in target_schema
        if isinstance(field.dataType, AtomicType)
    }
    columns = [
        (
            f"try_cast({quote(name)} AS {atomic_types[name]}) AS {quote(name)}"
            if name in atomic_types
            else quote(name)
        )
        for name in df.columns
    ]
    return df.selectExpr(*columns).to(target_schema)
