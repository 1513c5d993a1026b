"""List directory trees as DataFrames of file metadata, without reading file contents."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from brookmill.session import materialize, create_small_df, get_parallelism
from brookmill.sources.files import SOURCE_FILE_COLUMN, WHOLE_FILES, is_hidden
from brookmill.storage import Storage

_ENTRY_COLUMNS = (
    "file_path STRING, is_folder BOOLEAN, size_bytes BIGINT, modified_micros BIGINT"
)
_ENTRIES_PER_BATCH = 10_000


def list_data_files(
    spark: SparkSession, directories: Sequence[str], pattern: str | None = None
) -> DataFrame:
    """List `source_file` and `size_bytes` for the files that Spark would read. `pattern` is a file name glob."""
    if not directories:
        return create_small_df(
            spark, [], f"{SOURCE_FILE_COLUMN} STRING, size_bytes BIGINT"
        )
    file_format = (
        WHOLE_FILES.with_options(pathGlobFilter=pattern) if pattern else WHOLE_FILES
    )
    return file_format.read(spark, directories).selectExpr(
        SOURCE_FILE_COLUMN, "length AS size_bytes"
    )


def build_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """List all files under `root`, including the empty and hidden files that Spark's own listing skips.

    The tree is traversed breadth-first, with each level's directories distributed across executors. Returns
    `file_path` (relative to `root`), `file_name`, `size_bytes`, `loadable` and `modified_at`.
    """
    list_dirs = _make_folder_lister(Storage(spark, root).root)
    dirs_df = spark.sql("SELECT '' AS file_path")
    dir_count = 1
    level_dfs = []
    while dir_count:
        observation = Observation()
        partitioned_df = (
            dirs_df.repartition(min(dir_count, get_parallelism(spark)), "file_path")
            if dir_count > 1
            else dirs_df
        )
        entries_df = partitioned_df.mapInArrow(list_dirs, _ENTRY_COLUMNS)
        level_dfs.append(
            materialize(
                entries_df.observe(
                    observation, F.expr("count_if(is_folder) AS folders")
                )
            )
        )
        dirs_df = level_dfs[-1].filter("is_folder").select("file_path")
        dir_count = observation.get["folders"]
    return (
        reduce(DataFrame.union, level_dfs)
        .filter("NOT is_folder")
        .selectExpr(
            "file_path",
            "substring_index(file_path, '/', -1) AS file_name",
            "size_bytes",
            f"size_bytes > 0 AND NOT {is_hidden('file_path')} AS loadable",
            "timestamp_micros(modified_micros) AS modified_at",
        )
    )


def resolve_arrow_location(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path. Unlike Hadoop's, it can be used in Python workers."""
    if uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), re.sub(r"^file:/*", "/", uri)
    return arrow_fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _make_folder_lister(root_uri: str):
    """Build a `mapInArrow` function that lists directories.

    It is a closure, so executors do not need this package installed.
    """
    filesystem, root = resolve_arrow_location(root_uri)
    schema = pa.schema(
        {
            "file_path": pa.string(),
            "is_folder": pa.bool_(),
            "size_bytes": pa.int64(),
            "modified_micros": pa.int64(),
        }
    )

    def list_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for directory in batch.column("file_path").to_pylist():
                prefix = f"{directory}/" if directory else ""
                entries = filesystem.get_file_info(
                    arrow_fs.FileSelector(f"{root}/{prefix}")
                )
                for start in range(0, len(entries), _ENTRIES_PER_BATCH):
                    chunk = entries[start : start + _ENTRIES_PER_BATCH]
                    columns = [
                        [prefix + entry.base_name for entry in chunk],
                        [entry.type == arrow_fs.FileType.Directory for entry in chunk],
                        [entry.size for entry in chunk],
                        [(entry.mtime_ns or 0) // 1000 for entry in chunk],
                    ]
                    yield pa.record_batch(columns, schema=schema)

    return list_dirs
