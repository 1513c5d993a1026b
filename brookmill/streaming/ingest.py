"""Streaming file ingestion. New files are discovered by directory listing and tracked in the checkpoint."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from brookmill.schemas import Schema
from brookmill.session import run_concurrently
from brookmill.sources.files import (
    MICRO_BATCH_COLUMN,
    SOURCE_FILE_COLUMN,
    TEXT_LINES,
    WHOLE_FILES,
    FileFormat,
    Readable,
    read_files,
    stream_files,
    with_relative_paths,
    with_source_file,
)
from brookmill.sources.json_lines import (
    JsonLines,
    filter_non_blank_lines,
    has_new_field,
)
from brookmill.sources.json_records import parse_lines
from brookmill.streaming.increments import MicroBatch, for_each_micro_batch
from brookmill.streaming.sinks import Transform, append_stream
from brookmill.tables import StoredTable, Table

_LINE_COLUMN = "__line"
_ERROR_COLUMN = "__problem"


@dataclass(frozen=True)
class Pace:
    """Caps the micro-batch size so that a failure while processing a backlog does not lose days of work.

    The limit is `files` if set, otherwise `bytes`. Files are deferred, never skipped; an oversized file gets its own batch.
    """

    files: int | None = None
    bytes: int = 256 * 1024**3

    def of(self, file_format: FileFormat) -> FileFormat:
        if self.files:
            return file_format.with_options(maxFilesPerTrigger=str(self.files))
        return file_format.with_options(maxBytesPerTrigger=str(self.bytes))


def ingest_files(
    source_dir: str,
    file_format: Readable,
    table: Table,
    interval: str | None = None,
    *,
    pace: Pace = Pace(),
    with_origin: bool = False,
) -> StreamingQuery:
    """Append rows from new files, evolving the table schema as new fields appear.

    The schema is tracked by the table rather than the stream, so evolving it needs no restart and rereads no earlier
    files. A missing table is created with the columns of all existing files, regardless of `pace`. `with_origin` adds
    the lineage columns `source_file` and `increment_no` (the 1-based micro-batch number).
    """
    spark = table.spark

    def apply_lineage_columns(
        df: DataFrame, batch: MicroBatch | None = None
    ) -> DataFrame:
        if with_origin:
            return df.withColumn(
                MICRO_BATCH_COLUMN, F.lit(batch.position[0] + 1 if batch else 0)
            )
        return (
            df
            if table.exists and SOURCE_FILE_COLUMN in table.schema.names
            else df.drop(SOURCE_FILE_COLUMN)
        )

    def append_files(batch: MicroBatch) -> None:
        if batch.is_new_to(table) and (paths := _collect_paths(batch.rows)):
            df = file_format.read(spark, paths, table.schema)
            batch.append_once(table, apply_lineage_columns(df, batch), add_columns=True)

    def append_lines(batch: MicroBatch) -> None:
        with table.writing():
            if batch.is_new_to(table):
                _append_json_lines(
                    batch,
                    file_format,
                    table,
                    lambda df: apply_lineage_columns(df, batch),
                )

    if isinstance(file_format, JsonLines):
        lines_df = with_source_file(
            stream_files(spark, source_dir, pace.of(file_format.line_format))
        )
        stream_df = filter_non_blank_lines(lines_df)
        process_batch = append_lines
    else:
        stream_df = stream_files(spark, source_dir, pace.of(WHOLE_FILES)).select("path")
        process_batch = append_files
    if not table.exists:
        existing_paths = _collect_paths(read_files(spark, source_dir, WHOLE_FILES))
        table.create(
            apply_lineage_columns(
                file_format.read(spark, existing_paths, StructType())
            ).schema
        )
    return for_each_micro_batch(stream_df, table, process_batch, interval)


def ingest_whole_files(
    source_dir: str, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Append one row per new file with its relative `file_path`, `size_bytes`, `modified_at` and `content`."""
    files_df = stream_files(table.spark, source_dir, Pace().of(WHOLE_FILES))
    return append_stream(with_relative_paths(files_df, source_dir), table, interval)


def ingest_json_lines(
    source_dir: str, schema: Schema, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Parse each non-blank line with `schema` and append it, replacing invalid values with nulls."""
    return append_stream(
        parse_lines(
            _stream_lines(table, source_dir),
            _LINE_COLUMN,
            schema,
            keep=[SOURCE_FILE_COLUMN],
        ),
        table,
        interval,
    )


def ingest_json_lines_with_quarantine(
    source_dir: str,
    schema: Schema,
    table: Table,
    quarantine_table: Table,
    interval: str | None = None,
) -> StreamingQuery:
    """Append valid lines to `table` as typed rows, and invalid ones to `quarantine_table` as `line` and `problem`."""
    parsed_df = parse_lines(
        _stream_lines(table, source_dir),
        _LINE_COLUMN,
        schema,
        keep=[SOURCE_FILE_COLUMN, _LINE_COLUMN],
        problem=_ERROR_COLUMN,
    )

    def select_valid_rows(df: DataFrame) -> DataFrame:
        return df.filter(f"{_ERROR_COLUMN} IS NULL").drop(_LINE_COLUMN, _ERROR_COLUMN)

    def select_invalid_rows(df: DataFrame) -> DataFrame:
        invalid_df = df.filter(f"{_ERROR_COLUMN} IS NOT NULL")
        return invalid_df.selectExpr(
            SOURCE_FILE_COLUMN, f"{_LINE_COLUMN} AS line", f"{_ERROR_COLUMN} AS problem"
        )

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.rows.persist()
        try:
            run_concurrently(
                table.spark,
                lambda: batch.append_once(table, select_valid_rows(batch_df)),
                lambda: batch.append_once(
                    quarantine_table, select_invalid_rows(batch_df)
                ),
            )
        finally:
            batch_df.unpersist()

    table.create(select_valid_rows(parsed_df).schema)
    quarantine_table.create(select_invalid_rows(parsed_df).schema)
    return for_each_micro_batch(parsed_df, table, process_batch, interval)


class _SchemaEvolutionRequired(Exception):
    """Aborts a write so it can be retried with an evolved schema. Carries the reparsed DataFrame."""


def _append_json_lines(
    batch: MicroBatch, json_lines: JsonLines, table: Table, transform: Transform
) -> None:
    """Append a micro-batch in a single pass, writing it a second time only in the rare case that it has new fields."""
    parsed_df = json_lines.parse(batch.rows, table.schema)
    observation = Observation()

    def check_schema_drift() -> None:
        if observation.get["new"]:
            evolved_df = json_lines.parse(
                batch.rows, json_lines.columns_for(batch.rows, table.schema)
            )
            if evolved_df.columns != parsed_df.columns:
                raise _SchemaEvolutionRequired(evolved_df)

    output_df = transform(
        parsed_df.observe(
            observation, F.count_if(has_new_field(table.schema)).alias("new")
        )
    )
    try:
        table.append(
            output_df,
            add_columns=True,
            skip_empty=True,
            marks=batch.marks,
            check=check_schema_drift,
        )
    except _SchemaEvolutionRequired as exc:
        batch.append_once(table, transform(*exc.args), add_columns=True)


def _collect_paths(files_df: DataFrame) -> list[str]:
    return [row.path for row in files_df.select("path").collect()]


def _stream_lines(table: StoredTable, source_dir: str) -> DataFrame:
    return with_source_file(
        stream_files(table.spark, source_dir, Pace().of(TEXT_LINES))
    ).withColumnRenamed("value", _LINE_COLUMN)
