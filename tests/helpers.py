"""Test helpers for landing directories, streaming sources and fault injection."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from brookmill import Warehouse
from brookmill.schemas import to_struct_type
from brookmill.session import unique_name
from brookmill.sources.files import FileFormat, stream_files
from brookmill.storage import NumberedRecords


def land_files(folder: Path, files: dict[str, str]) -> str:
    """Write each text file atomically under `folder` and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / ".arriving").write_bytes(content.encode())
        (folder / ".arriving").replace(folder / name)
    return str(folder)


def write_parquet(path: Path, columns: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(to_struct_type(columns))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


class ParquetStreamSource:
    """A streaming file source that tests feed by writing rows to a directory as Parquet files."""

    def __init__(self, spark: SparkSession, folder: Path, columns: str):
        self._folder, self._columns = folder, columns
        self.stream: DataFrame = stream_files(
            spark, str(folder), FileFormat("parquet", schema=columns)
        )

    def send(self, *rows: tuple) -> None:
        name = unique_name("rows")
        write_parquet(self._folder / f".{name}", self._columns, list(rows))
        (self._folder / f".{name}").rename(self._folder / f"{name}.parquet")


def delete_last_commit(warehouse: Warehouse, stream_name: str) -> None:
    """Force a stopped stream to replay its last micro-batch, simulating a crash just before the commit."""
    commits_dir = local_path(warehouse.checkpoint(stream_name)) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@contextmanager
def failing_writes_to(table_name: str) -> Iterator[None]:
    """Make writes to the table fail at commit time, and assert that the block raises the injected error."""
    original_write = NumberedRecords.write

    def write_or_fail(store: NumberedRecords, index: int, record: dict) -> None:
        if store.folder.endswith(f"/{table_name}/history") and index > 0:
            raise OSError("storage is out of reach")
        original_write(store, index, record)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="storage is out of reach"
    ):
        patch.setattr(NumberedRecords, "write", write_or_fail)
        yield


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute `df` and return the number of rows written by each shuffle."""
    df.collect()
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName() in (
            "ResultQueryStage",
            "ShuffleQueryStage",
            "BroadcastQueryStage",
        ):
            nodes.append(node.plan())
        else:
            nodes += [
                node.children().apply(index) for index in range(node.children().size())
            ]
    return counts
