"""Test task retries by failing each task partway through its first attempt, simulating executor loss."""

import pytest
from pyspark import TaskContext

from brookmill.operators.ordered import number_rows
from brookmill.operators.quality import ValidatedTable, Rule, RuleMetrics
from brookmill.skew import lookup_join
from brookmill.streaming.sinks import append_stream
from tests.compare import assert_rows
from tests.helpers import ParquetStreamSource

ROW_COUNT = 600


def inject_transient_failure(df):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is gone")

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.fixture
def unsteady(spark):
    return inject_transient_failure(
        spark.range(ROW_COUNT, numPartitions=3).selectExpr(
            "id", "IF(id % 3 = 0, NULL, 1L) AS key"
        )
    )


def test_retries_do_not_duplicate_rows_or_rule_metrics(warehouse, unsteady):
    target = ValidatedTable(
        warehouse.table("clean"), [Rule("has_key", "key IS NOT NULL", "drop")]
    )
    assert target.append(unsteady) == [RuleMetrics("has_key", "drop", 400, 200)]
    assert target.table.read().count() == target.table.row_count == 400


def test_salted_join_and_row_numbering_emit_each_row_exactly_once(
    frame, unsteady, as_if_large
):
    joined_df = lookup_join(
        unsteady, frame("key BIGINT, label STRING", [(1, "hot")]), ["key"]
    )
    expected = [(n + 1, n, "hot" if n % 3 else None) for n in range(ROW_COUNT)]
    assert_rows(number_rows(joined_df, ["id"], "position").drop("key"), expected)


def test_file_sink_excludes_output_of_failed_attempts(spark, warehouse, tmp_path):
    source = ParquetStreamSource(spark, tmp_path / "feed", "id INT")
    table = warehouse.table("raw")
    source.send((1,), (2,))
    append_stream(inject_transient_failure(source.stream), table).awaitTermination()
    assert_rows(table.read(), [(1,), (2,)])
