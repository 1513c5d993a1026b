import random

import pytest
from pyspark.errors import AnalysisException

from brookmill.operators.deliveries import iter_deliveries
from brookmill.operators.ordered import SkewAwareWindow, as_of_join, number_rows
from brookmill.operators.picking import greatest_per_key, least_per_key, top_per_group
from tests.compare import assert_rows, rows_of
from tests.helpers import ParquetStreamSource, get_physical_plan


def test_greatest_and_least_per_key_rank_nulls_last_and_break_ties_on_other_columns(
    frame,
):
    df = frame(
        "note STRING, k INT, at INT",
        [("a", 1, None), ("b", 1, 5), ("c", 1, 5), (None, 1, 5), ("d", None, None)],
    )
    assert_rows(greatest_per_key(df, ["k"], ["at"]), [("c", 1, 5), ("d", None, None)])
    assert_rows(least_per_key(df, ["k"], ["at"]), [("b", 1, 5), ("d", None, None)])


def test_greatest_per_key_supports_map_columns(spark):
    df = spark.range(4).selectExpr("0 AS k", "id", "map('id', id) AS labels")
    assert greatest_per_key(df, ["k"], ["id"]).first().labels == {"id": 3}


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).selectExpr("id", "id % 2 AS k"), ["k"], "id DESC", 2
    )
    assert "Partial" in get_physical_plan(top_df)
    assert_rows(top_df, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])


@pytest.mark.parametrize("share_with_value", [1.0, 0.02])
def test_previous_and_next_non_null_values_match_brute_force(
    frame, any_size, share_with_value
):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([0, 0, None, rng.randrange(60)]),
            step,
            step if rng.random() < share_with_value else None,
        )
        for step in rng.sample(range(10_000), 900)
    ]

    def find_nearest_value(key, step, sign):
        candidates = [
            value
            for k, _, value in rows
            if k == key and value is not None and sign * (value - step) > 0
        ]
        return min(candidates, key=lambda value: abs(value - step), default=None)

    df = frame("k INT, step INT, value INT", rows)
    window = SkewAwareWindow(df, ["k"], ["step"])
    for window_func, sign in ((window.with_previous, -1), (window.with_next, 1)):
        expected = [(*row, find_nearest_value(row[0], row[1], sign)) for row in rows]
        assert_rows(window_func(df, "value", "near"), expected)


def test_window_distributes_hot_key_across_tasks(spark, as_if_large, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(4_000).selectExpr("0 AS k", "timestamp_micros(id) AS at")
    intervals = SkewAwareWindow(df, ["k"], ["at"]).with_next(df, "at", "until")
    task_df = intervals.selectExpr("until", "spark_partition_id() AS task")
    assert (
        max(
            count
            for _, count in rows_of(task_df.groupBy("task").agg({"until": "count"}))
        )
        < 1_500
    )


def test_as_of_join_matches_brute_force(frame, any_size):
    rng = random.Random(2)
    versions = {
        (rng.choice([1, 1, 2, None]), rng.choice([None, *range(5, 80)]))
        for _ in range(70)
    }
    events = [
        (
            rng.choice([1, 1, 2, 3, None]),
            rng.choice([None, 40, 40, rng.randrange(90)]),
            n % 3,
        )
        for n in range(600)
    ]

    def find_version_as_of(key, time):
        is_valid = None not in (key, time)
        return max(
            (
                since
                for k, since in versions
                if is_valid and k == key and since is not None and since <= time
            ),
            default=None,
        )

    versions_df = frame(
        "k INT, since INT, label INT", [(key, since, since) for key, since in versions]
    )
    joined_df = as_of_join(
        frame("k INT, at INT, n INT", events), versions_df, ["k"], "at", "since"
    )
    assert_rows(
        joined_df, [(*event, find_version_as_of(*event[:2])) for event in events]
    )


def test_number_rows_assigns_global_row_numbers_across_multiple_partitions(
    frame, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = [None, "", " z", "B", "a", "～", "🙂"]
    rows = [(name, n) for n in range(50) for name in reversed(names)]
    numbered_df = number_rows(frame("name STRING, n INT", rows), ["name"], "position")
    assert len(numbered_df.inputFiles()) > 4
    assert_rows(
        numbered_df.drop("n"),
        [(index + 1, names[index // 50]) for index in range(len(rows))],
    )
    assert_rows(numbered_df.drop("position"), rows)


def test_number_rows_handles_empty_input(frame):
    assert number_rows(frame("n INT", []), ["n"], "position").count() == 0


def test_number_rows_rejects_streaming_input(spark, tmp_path):
    with pytest.raises(AnalysisException, match="cannot be sorted"):
        number_rows(
            ParquetStreamSource(spark, tmp_path, "n INT").stream, ["n"], "position"
        )


def test_iter_deliveries_yields_in_order_and_rejects_null_ids(frame):
    df = frame("d INT", [(10,), (2,), (10,)])
    for page_size in (1, 2, 3):
        assert [
            (n, delivery_df.count())
            for n, delivery_df in iter_deliveries(df, "d", page_size)
        ] == [(2, 1), (10, 2)]
    with pytest.raises(ValueError, match="whole numbers"):
        list(iter_deliveries(frame("d INT", [(None,)]), "d"))
