"""Session defaults, shared scratch space and small helpers for running jobs."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from brookmill.schemas import Schema, to_struct_type, type_to_sql
from brookmill.sqltext import quote

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # INT96, the default, has no min/max statistics, so timestamp filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

ROWS_IN_MEMORY_SETTING = "spark.brookmill.rowsInMemory"
DEFAULT_ROWS_IN_MEMORY = 1_000_000

_STREAMING = "org.apache.spark.sql.execution.streaming"


def build_session(
    app_name: str = "brookmill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session with the library's defaults. Without `master`, spark-submit decides where it runs."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the explicitly configured shuffle partition count."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the tasks needed to sort or group `row_count` rows, using all cores and limiting rows per task.

    Spark sizes tasks by compressed input bytes, which is a poor predictor of the row count after expansion.
    """
    rows_in_memory = int(
        spark.conf.get(ROWS_IN_MEMORY_SETTING, str(DEFAULT_ROWS_IN_MEMORY))
    )
    return max(
        math.ceil(row_count / rows_in_memory), spark.sparkContext.defaultParallelism
    )


def tune_for_streams(spark: SparkSession) -> None:
    """Override Spark defaults that slow down file streams. Explicitly configured settings are preserved."""
    # Given many paths, Spark launches one listing task per path. Limit this to a single wave of tasks.
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_parallelism(spark)
        )
    }
    if is_local_mode(spark):
        # The state store writes several files per partition per micro-batch; by default each rename forks processes.
        settings["spark.sql.shuffle.partitions"] = str(get_parallelism(spark))
        manager_class = (
            f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        settings["spark.sql.streaming.checkpointFileManagerClass"] = manager_class
    else:
        # Use RocksDB because per-customer or per-author state does not fit in the executor heap.
        settings["spark.sql.streaming.stateStore.providerClass"] = (
            f"{_STREAMING}.state.RocksDBStateStoreProvider"
        )
        settings[
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
        ] = "true"
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="brookmill-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def unique_name(prefix: str) -> str:
    """Append a random suffix to `prefix`, for use as a directory, view or database name."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/{unique_name(prefix)}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared directory as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with the row count observed during the write."""
    observation = Observation()
    return (
        materialize(df.observe(observation, F.expr("count(1) AS rows"))),
        observation.get["rows"],
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage of `df` with a reliable checkpoint, which is cheaper than `materialize` inside a loop."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few status records without starting Python workers."""
    struct = to_struct_type(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {type_to_sql(field.dataType)}) AS {quote(field.name)}"
        for field in to_struct_type(schema)
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
