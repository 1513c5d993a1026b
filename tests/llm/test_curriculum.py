import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from brookmill.llm import curriculum
from brookmill.llm.curriculum import Curriculum, with_stored_position
from tests.compare import assert_rows, rows_of
from tests.llm.brute_force import compute_target_sizes

SCHEDULE_SCHEMA = "source STRING, weights ARRAY<DOUBLE>"


def test_stream_follows_cumulative_schedule_weights(spark, frame, any_size):
    schedules = {"rising": [0.0, 4.0], "paused": [6.0, 0.0, 0.0, 6.0], None: [2.0]}
    docs = spark.range(900).selectExpr(
        "id AS doc_id", "array('rising', 'paused', NULL)[id % 3] source", "'a b' text"
    )
    stream = (
        Curriculum(docs, frame(SCHEDULE_SCHEMA, list(schedules.items())), budget=1.5)
        .stream()
        .collect()
    )
    assert [row.position for row in stream] == sorted(row.position for row in stream)
    assert len({(row.doc_id, row.epoch) for row in stream}) == len(stream) == 1_350

    times = np.linspace(0, 1, 30_001)
    for source, knots in schedules.items():
        cumulative_weights = np.interp(
            times, np.linspace(0, 1, len(knots)), knots
        ).cumsum()
        source_rows = [row for row in stream if row.source == source]
        cumulative_counts = np.interp(
            [row.position for row in source_rows],
            times,
            450 * cumulative_weights / cumulative_weights[-1],
        )
        assert cumulative_counts == pytest.approx(np.arange(450) + 0.5, abs=0.1)
        assert [row.epoch for row in source_rows] == [0] * 300 + [1] * 150


@pytest.mark.parametrize("budget", [0.0, 0.4, 1.5, 9.0])
def test_redistributes_excess_budget_from_small_sources(frame, budget):
    sizes = {"a": 10, "b": 70, "c": 300, "d": 900, "e": 0}
    weights = {"a": 5.0, "b": 2.5, "c": 2.0, "d": 0.5, "e": 1.0}
    docs = frame(
        "doc_id INT, source STRING, n INT",
        [(doc_id, *entry) for doc_id, entry in enumerate(sizes.items())],
    )
    schedules = frame(
        SCHEDULE_SCHEMA, [(source, [weight]) for source, weight in weights.items()]
    )
    plan = Curriculum(docs, schedules, budget=budget, max_epochs=2, size="n").plan()
    assert_rows(
        plan.select("doc_id", "target"),
        enumerate(map(float, compute_target_sizes(sizes, weights, budget, 2).values())),
    )


def test_plan_is_independent_of_partitioning(spark, frame):
    docs = spark.range(300).selectExpr(
        "id AS doc_id", "string(id % 2) AS source", "repeat('w ', id % 17) AS text"
    )
    schedules = frame(SCHEDULE_SCHEMA, [("0", [0.1, 0.7]), ("1", [0.3])])
    assert set(rows_of(Curriculum(docs.repartition(5), schedules).plan())) == set(
        rows_of(Curriculum(docs, schedules).plan())
    )


def test_stream_skips_invalid_schedules_and_documents(frame):
    docs = frame(
        "doc_id INT, source STRING, text STRING, epoch STRING",
        [
            *[(1, "a", "w", "x")] * 2,
            (2, "a", None, "x"),
            (3, "b", "w", "x"),
            (4, "c", "w", "x"),
            (None, "a", "w", "x"),
        ],
    )
    schedules = [
        ("a", [1.0]),
        ("a", [0.0]),
        ("b", [None, -1.0, float("nan")]),
        ("c", []),
        ("d", None),
    ]
    stream = Curriculum(docs, frame(SCHEDULE_SCHEMA, schedules), max_epochs=2).stream()
    assert_rows(stream, [(1, "a", "w", 0, 0.25), (1, "a", "w", 1, 0.75)])


@pytest.mark.parametrize("broadcast_files", [0, 100])
def test_stored_position_follows_part_file_and_row_order(
    spark, tmp_path, configure, monkeypatch, broadcast_files
):
    monkeypatch.setattr(curriculum, "MAX_BROADCAST_FILES", broadcast_files)
    configure("spark.sql.files.maxPartitionBytes", 2_000)
    for part, doc_ids in {
        "00002": range(3),
        "00003": range(0),
        "99999": range(3, 90),
        "100000": range(90, 100),
    }.items():
        columns = dict.fromkeys(
            ["doc_id", "Position", "_metadata", "file", "a.b"],
            pa.array(doc_ids, pa.int64()),
        )
        pq.write_table(
            pa.table(columns), tmp_path / f"part-{part}.parquet", row_group_size=10
        )
    result_df = with_stored_position(spark.read.parquet(str(tmp_path)))
    assert result_df.columns == ["doc_id", "_metadata", "file", "a.b", "position"]
    assert_rows(
        result_df,
        [
            (doc_id, doc_id, doc_id, doc_id, (doc_id + 0.5) / 100)
            for doc_id in range(100)
        ],
    )


def test_stored_position_is_zero_for_in_memory_rows(frame):
    assert_rows(
        with_stored_position(frame("doc_id INT", [(1,), (None,)])),
        [(1, 0.0), (None, 0.0)],
    )
