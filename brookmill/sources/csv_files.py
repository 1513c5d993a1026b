"""Read CSV files whose headers differ from file to file.

Spark's reader applies one column order to all input files, which silently swaps values when a producer
reorders its columns. This module groups files by header and reads each group with its own schema.
"""

from __future__ import annotations

import csv
import io
import posixpath
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brookmill.functions.plain_text import infer_types, cast_text_sql, format_value_sql
from brookmill.session import create_empty_df, create_small_df
from brookmill.sources.files import RESCUED_COLUMN, SOURCE_FILE_COLUMN, FileFormat
from brookmill.sources.inventory import resolve_arrow_location
from brookmill.sqltext import literal, quote

_TEXT_FORMAT = FileFormat("text")
_BLANK_CHARACTERS = "".join(map(chr, range(0x21)))
_MAX_HEADER_CHARACTERS = 100_000
_HEADERS_PER_TASK = 200


@dataclass(frozen=True)
class CsvFormat:
    """UTF-8 delimited text, with fields double-quoted where needed and embedded quotes escaped by doubling.

    Empty, missing or uncastable fields become null, and extra fields are ignored. The raw text of any field that
    does not round-trip through its column type is preserved in `_rescued`; see `get_raw_field_text`.

    Attributes:
        header: whether each file starts with a header row. If not, the known schema is applied by position.
        multiline: whether quoted fields may contain newlines. Multiline files cannot be split across tasks.
    """

    delimiter: str = ","
    header: bool = True
    multiline: bool = False

    def read(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        known_schema: StructType | None = None,
    ) -> DataFrame:
        """Read the given files and add `source_file`. Types are inferred for columns not in `known_schema`."""
        known_fields = [
            column
            for column in known_schema or []
            if column.name not in (SOURCE_FILE_COLUMN, RESCUED_COLUMN)
        ]
        files_by_columns: dict[tuple[str, ...], list[str]] = defaultdict(list)
        for line, files in sorted(_group_files_by_header(spark, paths).items()):
            files_by_columns[
                self._column_names(line, [column.name for column in known_fields])
            ] += files
        if not files_by_columns:
            return create_empty_df(
                spark, f"{RESCUED_COLUMN} STRING, {SOURCE_FILE_COLUMN} STRING"
            )
        group_dfs = (
            self._read_text(spark, names, files)
            for names, files in files_by_columns.items()
        )
        raw_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            group_dfs,
        )

        names = [name for name in raw_df.columns if name != SOURCE_FILE_COLUMN]
        types = {column.name.lower(): column.dataType for column in known_fields}
        inferred_fields = infer_types(
            raw_df, [name for name in names if name.lower() not in types]
        )
        types |= {column.name.lower(): column.dataType for column in inferred_fields}
        select_exprs, rescued_args = [], []
        for position, name in enumerate(names):
            column, data_type = quote(name), types[name.lower()]
            select_exprs += [
                f"{cast_text_sql(column, data_type)} AS {column}",
                f"{column} AS __text_{position}",
            ]
            rescued_args += [
                literal(name.lower()),
                f"nullif(__text_{position}, {format_value_sql(column, data_type)})",
            ]
        rescued_expr = f"IF(coalesce({', '.join(rescued_args[1::2])}) IS NULL, NULL, to_json(named_struct({', '.join(rescued_args)})))"
        typed_df = raw_df.selectExpr(*select_exprs, SOURCE_FILE_COLUMN)
        return typed_df.selectExpr(
            *map(quote, names),
            f"{rescued_expr} AS {RESCUED_COLUMN}",
            SOURCE_FILE_COLUMN,
        )

    def _column_names(self, first_line: str, known_names: list[str]) -> tuple[str, ...]:
        """Resolve column names, replacing empty, duplicate or reserved ones with Spark-style positional names."""
        fields = next(csv.reader([first_line], delimiter=self.delimiter))
        candidate_names = (
            [name.strip() for name in fields]
            if self.header
            else known_names or [""] * len(fields)
        )
        used_names = {"", SOURCE_FILE_COLUMN, RESCUED_COLUMN}
        names = []
        for position, name in enumerate(candidate_names):
            names.append(f"_c{position}" if name.lower() in used_names else name)
            used_names.add(name.lower())
        return tuple(names)

    def _read_text(
        self, spark: SparkSession, names: Sequence[str], files: Sequence[str]
    ) -> DataFrame:
        schema = ", ".join(f"{quote(name)} STRING" for name in names)
        dialect = {"sep": self.delimiter, "escape": '"'}
        if self.multiline:
            options = {**dialect, "multiLine": "true", "header": str(self.header)}
            return FileFormat("csv", options, schema).read(spark, files)
        # Read as text because Spark's CSV reader skips whitespace-only lines, which must count as rows.
        lines_df = _TEXT_FORMAT.read(spark, files).filter("value <> ''")
        if self.header:
            lines_df = lines_df.filter(~_is_first_line())
        return lines_df.withColumn("row", F.from_csv("value", schema, dialect)).select(
            "row.*", SOURCE_FILE_COLUMN
        )


def get_raw_field_text(df: DataFrame, name: str) -> Column:
    """Return a loaded field's original text regardless of its column type, or null if it is missing."""
    column = next(
        (column for column in df.schema if column.name.lower() == name.lower()), None
    )
    if column is None:
        return F.lit(None).cast("string")
    rescued_expr = (
        f"from_json({RESCUED_COLUMN}, 'map<string, string>')[{literal(name.lower())}]"
    )
    return F.expr(
        f"nvl({rescued_expr}, {format_value_sql(quote(name), column.dataType)})"
    )


def _group_files_by_header(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, list[str]]:
    """Group files by their first non-blank line.

    All paths must be on the same file system. Tasks read only the start of each file.
    """
    if not paths:
        return {}
    root_uri = re.match(r"(\w+:)?(//[^/]*)?/", paths[0])[0]
    filesystem, root = resolve_arrow_location(root_uri)

    def read_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_groups = defaultdict(list)
            for path in batch["path"].to_pylist():
                stream = filesystem.open_input_stream(
                    posixpath.join(root, path.removeprefix(root_uri))
                )
                with io.TextIOWrapper(stream, "utf-8-sig", "replace") as reader:
                    lines = iter(partial(reader.readline, _MAX_HEADER_CHARACTERS), "")
                    if first_line := next(
                        (line for line in lines if line.strip(_BLANK_CHARACTERS)), None
                    ):
                        batch_groups[first_line.rstrip("\n")].append(path)
            if batch_groups:
                yield pa.record_batch(
                    {"line": list(batch_groups), "paths": list(batch_groups.values())}
                )

    paths_df = create_small_df(spark, ({"path": path} for path in paths), "path STRING")
    coalesced_df = paths_df.coalesce(len(paths) // _HEADERS_PER_TASK + 1)
    files_by_header = defaultdict(list)
    for line, group_paths in coalesced_df.mapInArrow(
        read_first_lines, "line STRING, paths ARRAY<STRING>"
    ).collect():
        files_by_header[line] += group_paths
    return files_by_header


def _is_first_line() -> Column:
    """Flag the first non-blank line of each file. The input must come directly from Spark's text reader.

    The UDF relies on each task reading a file's lines in order; the SQL equivalent would require a shuffle.
    Only one integer per line is sent to Python.
    """

    @F.arrow_udf("boolean")
    def is_new_file(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = np.zeros(1, np.int64)
        for batch in batches:
            file_hashes = batch.to_numpy()
            is_first = np.zeros(len(batch), bool)
            candidate_hashes = np.append(previous_hash, file_hashes[file_hashes != 0])
            is_first[file_hashes != 0], previous_hash = (
                candidate_hashes[1:] != candidate_hashes[:-1],
                candidate_hashes[-1:],
            )
            yield pa.array(is_first)

    is_candidate = r"_metadata.file_block_start = 0 AND value RLIKE r'[^\x00-\x20]'"
    return is_new_file.asNondeterministic()(
        F.expr(f"IF({is_candidate}, xxhash64({SOURCE_FILE_COLUMN}) | 1, 0)")
    )
