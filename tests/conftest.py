from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from duckdb import DuckDBPyConnection
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from brookmill import Warehouse, build_session
from brookmill.schemas import to_struct_type
from brookmill.session import create_small_df, unique_name
from brookmill.skew import ROWS_PER_TASK_SETTING
from tests.awkward_data import write_edge_case_datasets
from tests.compare import open_datasets
from tests.helpers import get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        # The tests are short, so the JVM's C2 JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Allow two attempts per task so tests can inject a failure into the first.
    session = build_session("brookmill-tests", "local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    assert not session.streams.active


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    """Return a directory of all datasets, parametrized over the sample data and handwritten edge cases."""
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    return write_edge_case_datasets(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def duck(data_dir: str) -> DuckDBPyConnection:
    return open_datasets(data_dir)


@pytest.fixture
def frame(spark: SparkSession) -> Callable[[str, list[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and row tuples."""

    def create_df(schema_ddl: str, rows: list[tuple]) -> DataFrame:
        columns = to_struct_type(schema_ddl).names
        return create_small_df(
            spark, [dict(zip(columns, row, strict=True)) for row in rows], schema_ddl
        )

    return create_df


@pytest.fixture
def reopen(spark: SparkSession, tmp_path: Path) -> Callable[[], Warehouse]:
    """Return a factory that opens the test warehouse with an empty catalog database, simulating a new session."""
    return lambda: Warehouse(spark, str(tmp_path / "ware house"), unique_name("test"))


@pytest.fixture
def warehouse(reopen: Callable[[], Warehouse]) -> Warehouse:
    return reopen()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them on teardown."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def written(monkeypatch: pytest.MonkeyPatch) -> list[tuple[str, str]]:
    """Record the output path and physical plan of every Parquet write in the test."""
    writes = []
    original_write = DataFrameWriter.parquet

    def record_and_write(
        writer: DataFrameWriter, path: str, *args: object, **options: object
    ) -> None:
        writes.append((path, get_physical_plan(writer._df)))
        original_write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return writes


@pytest.fixture
def as_if_large(configure: Callable[[str, object], None]) -> None:
    """Force small inputs through the large-scale code paths: hot-key splitting and no broadcast joins."""
    configure(ROWS_PER_TASK_SETTING, 4)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")
