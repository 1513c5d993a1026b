"""Parse JSON lines and documents into typed rows, isolating errors to the invalid value or corrupt file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brookmill.functions.json_text import (
    allow_duplicate_keys,
    is_blank,
    parse_document,
    parse_entries,
    parse_object,
    cast_variant_sql,
)
from brookmill.schemas import Schema, to_struct_type
from brookmill.sources.files import WHOLE_FILES, read_files, with_relative_paths
from brookmill.sqltext import literal, quote, quote_all

_MARKED_VALUE_TYPE_SQL = """CASE
    WHEN __value IS NULL THEN 'null'
    WHEN startswith(__value, ' ') THEN 'string'
    WHEN startswith(__value, '[') THEN 'array'
    WHEN startswith(__value, '{') THEN 'object'
    WHEN __value IN ('true', 'false') THEN 'boolean'
    WHEN __value RLIKE '^-?[0-9]+$' THEN 'integer'
    ELSE 'decimal'
END"""

_RECORD_COLUMN = "__record"


def _typed_columns(schema: StructType) -> list[str]:
    return [
        f"{cast_variant_sql(f'{_RECORD_COLUMN}.{quote(f.name)}', f.dataType)} AS {quote(f.name)}"
        for f in schema
    ]


def _first_error_sql(schema: StructType) -> str:
    cases = [f"WHEN {_RECORD_COLUMN} IS NULL THEN 'malformed'"]
    for column in schema:
        value = f"{_RECORD_COLUMN}.{quote(column.name)}"
        has_value = f"{value} IS NOT NULL AND NOT is_variant_null({value})"
        cases.append(
            f"WHEN {has_value} AND {cast_variant_sql(value, column.dataType)} IS NULL THEN {literal(column.name)}"
        )
    return f"CASE {' '.join(cases)} END"


def parse_lines(
    lines_df: DataFrame,
    column: str,
    schema: Schema,
    *,
    keep: Sequence[str] = (),
    problem: str | None = None,
) -> DataFrame:
    """Parse each non-blank line into the columns of `schema`, followed by the columns in `keep`.

    Missing fields and type mismatches become null, as do all fields of a line that is not a single valid JSON object.
    If set, `problem` names an error column containing `malformed` or the first field with a type mismatch.
    """
    allow_duplicate_keys(lines_df.sparkSession)
    struct_type = to_struct_type(schema)
    # A generator blocks predicate pushdown, which would make downstream filters parse each line again.
    record = F.explode(F.array(parse_object(column, struct_type.names)))
    error_exprs = (
        [f"{_first_error_sql(struct_type)} AS {quote(problem)}"] if problem else []
    )
    records_df = lines_df.filter(~is_blank(column)).withColumn(_RECORD_COLUMN, record)
    return records_df.selectExpr(
        *_typed_columns(struct_type), *quote_all(keep), *error_exprs
    )


def read_documents(
    spark: SparkSession, root: str, schema: Schema, pattern: str = "*.json"
) -> DataFrame:
    """Recursively read JSON files that each contain an object or an array of objects, producing one row per object.

    Returns `file_path`, the columns of `schema` and `corrupt`. A file with any other content yields one corrupt row.
    """
    allow_duplicate_keys(spark)
    struct_type = to_struct_type(schema)
    files_df = with_relative_paths(
        read_files(spark, root, WHOLE_FILES.with_options(pathGlobFilter=pattern)), root
    )
    objects = F.coalesce(
        parse_document("text", struct_type.names), F.expr("array(NULL)")
    )
    return (
        files_df.selectExpr("file_path", "CAST(content AS STRING) AS text")
        .withColumn(_RECORD_COLUMN, F.explode(objects))
        .selectExpr(
            "file_path",
            *_typed_columns(struct_type),
            f"{_RECORD_COLUMN} IS NULL AS corrupt",
        )
    )


def count_field_types(
    lines_df: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count lines per `group_by`, top-level `field_name` and value type (`kind`), skipping non-object lines.

    The types are integer, decimal, string, boolean, null, array and object. Duplicate keys keep the last value.
    """
    # Inserting a space after every quote prefixes each string with a space and has no effect outside strings.
    # This distinguishes the string "1" from the number 1 once both are read as text.
    marked_df = lines_df.selectExpr(
        "*", f"""replace({quote(column)}, '"', '" ') AS __marked"""
    )
    fields_df = (
        marked_df.withColumn("__entries", F.explode(F.array(parse_entries("__marked"))))
        .selectExpr("*", "map_keys(__entries) AS __names")
        .selectExpr("*", "size(array_distinct(__names)) = size(__names) AS __unique")
        .selectExpr("*", "posexplode(__entries) AS (__position, __name, __value)")
        .filter(
            "__unique OR size(__names) - array_position(reverse(__names), __name) = __position"
        )
    )
    original_name = F.get(F.map_keys(parse_entries(column)), "__position")
    field_name = F.when(F.expr("""contains(__name, '"')"""), original_name).otherwise(
        F.expr("substr(__name, 2)")
    )
    field_types_df = fields_df.withColumns(
        {"field_name": field_name, "kind": F.expr(_MARKED_VALUE_TYPE_SQL)}
    )
    return field_types_df.groupBy(*group_by, "field_name", "kind").agg(
        F.expr("count(1) AS line_count")
    )
