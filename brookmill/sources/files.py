"""Batch and streaming readers for any file format that Spark supports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from brookmill.schemas import (
    Schema,
    to_struct_type,
    reconcile_inferred_type,
    merge_schemas,
)
from brookmill.sqltext import literal, quote
from brookmill.storage import Storage, escape_glob

SOURCE_FILE_COLUMN = "source_file"
MICRO_BATCH_COLUMN = "increment_no"
# Rescued data column, where loaders preserve the raw text of data that does not fit the schema.
RESCUED_COLUMN = "_rescued"

# Formats whose schema does not depend on the file contents.
_FIXED_SCHEMAS = {
    "text": "value STRING",
    "binaryFile": "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY",
}


class SchemaError(ValueError):
    """Raised when a schema cannot be inferred from the files or conflicts with the known schema."""


class Readable(Protocol):
    """A file format that loaders can use: `FileFormat`, `CsvFormat` or `JsonLines`."""

    def read(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        known_schema: StructType | None = None,
    ) -> DataFrame:
        """Read the files and add `source_file`. `known_schema` describes the target's existing columns."""


@dataclass(frozen=True)
class FileFormat:
    """Reader configuration for a file format.

    Attributes:
        name: `json`, `csv`, `parquet`, `orc`, `text`, `binaryFile`, or any other source on Spark's classpath.
        options: Spark's reader options for that format.
        schema: the explicit schema. If omitted, it is inferred from the files.
        infer_types: whether to infer column types. If not, every JSON or CSV field is read as a string.
        expected: schema hints for columns with no values yet, or fractional columns with only integer values so far.
    """

    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    schema: Schema | None = None
    infer_types: bool = True
    expected: Schema | None = None

    @property
    def reader_options(self) -> dict[str, str]:
        return {"recursiveFileLookup": "true", **self.options}

    @property
    def declared_schema(self) -> StructType | None:
        schema = self.schema or _FIXED_SCHEMAS.get(self.name)
        return to_struct_type(schema) if schema else None

    def with_options(self, **options: str) -> FileFormat:
        return replace(self, options={**self.options, **options})

    def infer(self, spark: SparkSession, paths: Sequence[str]) -> StructType:
        """Infer the schema from the files, returning an empty schema if there are no files."""
        options = {
            "mergeSchema": True,
            "inferSchema": self.infer_types,
            "primitivesAsString": not self.infer_types,
            "dropFieldIfAllNull": self.expected is not None,
            **self.reader_options,
        }
        try:
            return spark.read.load(
                [escape_glob(path) for path in paths], self.name, **options
            ).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return StructType()

    def resolve(self, spark: SparkSession, paths: Sequence[str]) -> StructType:
        """Return the declared schema, falling back to the inferred schema reconciled with `expected`."""
        schema = self.declared_schema or reconcile_inferred_type(
            self.infer(spark, paths), to_struct_type(self.expected or StructType())
        )
        if not schema:
            raise SchemaError(
                f"There are no {self.name} records to infer columns from."
            )
        return schema

    def read(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        known_schema: StructType | None = None,
    ) -> DataFrame:
        """Read the given files and directories, recording each row's origin in `source_file`.

        JSON and CSV have no embedded schema, so when loading a table their fields use the types in `known_schema`.
        Records that do not match those types are also preserved in full in `_rescued`.
        """
        options = self.reader_options
        if (
            known_schema is not None
            and not self.schema
            and self.name in ("json", "csv")
        ):
            options["columnNameOfCorruptRecord"] = RESCUED_COLUMN
            inferred_schema = replace(
                self,
                options=options,
                expected=self.expected or f"{RESCUED_COLUMN} STRING",
            ).resolve(spark, paths)
            fields_by_name = {
                column.name.lower(): column
                for column in merge_schemas(known_schema, inferred_schema)
            }
            columns = (
                StructField(name, fields_by_name[name.lower()].dataType)
                for name in inferred_schema.names
                if name != RESCUED_COLUMN
            )
            schema = StructType([*columns, StructField(RESCUED_COLUMN, StringType())])
        else:
            schema = self.resolve(spark, paths)
        return with_source_file(
            spark.read.load(
                [escape_glob(path) for path in paths], self.name, schema, **options
            )
        )


TEXT_LINES = FileFormat("text", {"lineSep": "\n"})
WHOLE_FILES = FileFormat("binaryFile")


def read_files(spark: SparkSession, path: str, file_format: FileFormat) -> DataFrame:
    """Query a file, or a directory and its subdirectories, in place."""
    return file_format.read(spark, [path]).drop(SOURCE_FILE_COLUMN)


def stream_files(spark: SparkSession, path: str, file_format: FileFormat) -> DataFrame:
    """Stream the files under `path` with a fixed schema, creating the directory if it does not exist."""
    storage = Storage(spark, path)
    storage.make_folder(storage.root)
    schema = file_format.resolve(spark, [path])
    # By default Spark ignores files over a week older than the newest one, which would skip late-arriving files.
    options = {"maxFileAge": "36500d", **file_format.reader_options}
    return spark.readStream.load(
        escape_glob(storage.root), file_format.name, schema, **options
    )


def with_source_file(df: DataFrame) -> DataFrame:
    """Add each row's source file URI. `df` must come directly from a file source."""
    return df.selectExpr("*", f"_metadata.file_path AS {SOURCE_FILE_COLUMN}")


def file_name(uri_column: str = SOURCE_FILE_COLUMN) -> Column:
    """Extract the URL-decoded file name from a URI. Plus signs are literal in URI paths, so they are preserved."""
    return F.expr(
        f"url_decode(replace(substring_index({quote(uri_column)}, '/', -1), '+', '%2B'))"
    )


def is_hidden(relative_path_column: str) -> str:
    """Build a SQL predicate for paths with a segment starting with `.` or `_`, such as marker and temporary files."""
    return f"{quote(relative_path_column)} RLIKE '(^|/)[._]'"


def with_relative_paths(files_df: DataFrame, root: str) -> DataFrame:
    """Project `binaryFile` rows to `file_path` (relative to `root`), `size_bytes`, `modified_at` and `content`.

    Empty and hidden files are filtered out.
    """
    prefix = Storage(files_df.sparkSession, root).root + "/"
    return files_df.selectExpr(
        f"substr(path, length({literal(prefix)}) + 1) AS file_path",
        "length AS size_bytes",
        "modificationTime AS modified_at",
        "content",
    ).filter(f"size_bytes > 0 AND NOT {is_hidden('file_path')}")
