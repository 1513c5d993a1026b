from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from brookmill.streaming.changes import CurrentRows, RowHistory
from brookmill.streaming.counted import ScdType1TableWithCounts
from tests import change_model
from tests.change_model import CHANGE_SCHEMA, CHANGE_FEED
from tests.compare import assert_rows
from tests.helpers import ParquetStreamSource, failing_writes_to, delete_last_commit


@pytest.mark.parametrize(
    ("kind", "model"),
    [(CurrentRows, change_model.current), (RowHistory, change_model.history)],
)
def test_incremental_result_matches_batch_after_restarts_and_replays(
    spark, reopen, tmp_path, any_size, kind, model
):
    feed, sent_changes = (
        ParquetStreamSource(spark, tmp_path / "feed", CHANGE_SCHEMA),
        [],
    )
    for seed, truncates in enumerate(
        [[], [(None, None, "TRUNCATE", 30)], [(7, None, "TRUNCATE", 20)]]
    ):
        batch = (
            change_model.generate_random_changes(seed, 120 if seed < 2 else 6)
            + truncates
        )
        feed.send(*batch)
        sent_changes += batch
        target = kind(reopen(), "people", CHANGE_FEED)
        target.start(feed.stream).awaitTermination()
        assert_rows(target.read(), model(sent_changes))
        delete_last_commit(target.warehouse, "people")

    def is_ignored(key, _, op, seq):
        return seq is None or (kind is RowHistory if op == "TRUNCATE" else key is None)

    assert_rows(spark.table(target.full_name), model(sent_changes))
    assert_rows(
        target.ignored.read(),
        [change for change in sent_changes if is_ignored(*change)],
    )


def test_only_newer_change_reinserts_deleted_row(spark, warehouse, tmp_path):
    feed = ParquetStreamSource(spark, tmp_path / "feed", CHANGE_SCHEMA)
    target = CurrentRows(warehouse, "people", CHANGE_FEED)
    steps = [
        ((1, None, "DELETE", 6), []),
        ((1, "Ripon", "UPDATE", 5), []),
        ((1, "Leeds", None, 7), [(1, "Leeds")]),
    ]
    for change, expected in steps:
        feed.send(change)
        target.start(feed.stream).awaitTermination()
        assert_rows(spark.table(target.full_name), expected)


@pytest.mark.parametrize("kind", [CurrentRows, RowHistory])
def test_target_schema_evolves_with_new_feed_columns(spark, warehouse, tmp_path, kind):
    target = kind(warehouse, "people", CHANGE_FEED)
    for schema, change in (
        (CHANGE_SCHEMA, (1, "Ayr", None, 1)),
        (f"{CHANGE_SCHEMA}, age INT", (2, "Ely", None, 1, 40)),
    ):
        feed = ParquetStreamSource(spark, tmp_path / "feed", schema)
        feed.send(change)
        target.start(feed.stream).awaitTermination()
    assert_rows(spark.table(target.full_name).select("id", "age"), [(1, None), (2, 40)])


def test_truncate_timestamp_is_persisted_with_microsecond_precision(
    spark, reopen, tmp_path
):
    def make_timestamp(microsecond):
        return datetime(2024, 1, 1, microsecond=microsecond, tzinfo=UTC)

    feed = ParquetStreamSource(
        spark, tmp_path / "feed", CHANGE_SCHEMA.replace("seq INT", "seq TIMESTAMP")
    )
    for changes in (
        [(None, None, "TRUNCATE", make_timestamp(5))],
        [
            (1, "void", "INSERT", make_timestamp(5)),
            (2, "kept", "INSERT", make_timestamp(6)),
        ],
    ):
        feed.send(*changes)
        target = CurrentRows(reopen(), "people", CHANGE_FEED)
        target.start(feed.stream).awaitTermination()
    assert_rows(target.read(), [(2, "kept")])


@pytest.mark.parametrize("broken_table", ["people", "towns", "towns_movements"])
def test_counts_update_per_batch_and_recover_from_write_failure(
    spark, reopen, tmp_path, any_size, broken_table
):
    def open_target():
        feed_config = replace(CHANGE_FEED, exclude=["op", "seq", "d"])
        return ScdType1TableWithCounts(
            reopen(),
            "people",
            feed_config,
            counts_name="towns",
            groups=["town"],
            count_column="n",
            delivery="d",
        )

    feed, sent_changes, counts, expected_deltas = (
        ParquetStreamSource(spark, tmp_path / "feed", f"{CHANGE_SCHEMA}, d INT"),
        [],
        Counter(),
        [],
    )
    batches = {
        1: [*change_model.generate_random_changes(1, 80), (77, "Lone", "INSERT", 1)],
        2: change_model.generate_random_changes(2, 40),
        5: [(77, None, "DELETE", 2)],
        6: [(None, None, "TRUNCATE", 30)],
    }
    for batch_number, changes in batches.items():
        feed.send(*[(*change, batch_number) for change in changes])
        sent_changes += changes
        previous_counts, counts = counts, Counter(
            town for _, town in change_model.current(sent_changes)
        )
        expected_deltas += [
            (batch_number, t, counts[t], counts[t] - previous_counts[t])
            for t in previous_counts | counts
            if counts[t] != previous_counts[t]
        ]

    with failing_writes_to(broken_table):
        open_target().start(feed.stream).awaitTermination()
    restarted_target = open_target()
    restarted_target.start(feed.stream).awaitTermination()
    assert (5, "Lone", 0, -1) in expected_deltas
    assert_rows(restarted_target.movements.read(), expected_deltas)
    assert_rows(restarted_target.counts.read(), counts.items())


@pytest.mark.parametrize(
    ("kind", "rows_written"), [(CurrentRows, 100), (RowHistory, 200)]
)
def test_incremental_load_writes_only_changed_rows(
    spark, warehouse, tmp_path, written, kind, rows_written
):
    feed = ParquetStreamSource(spark, tmp_path / "feed", CHANGE_SCHEMA)
    target = kind(warehouse, "people", CHANGE_FEED)
    initial_load = [(n % 10_000, "Ayr", None, n) for n in range(20_000)]
    for changes in (initial_load, [(n, "Ely", None, 99_999) for n in range(100)]):
        written.clear()
        feed.send(*changes)
        target.start(feed.stream).awaitTermination()
    assert (
        spark.table(target.state.stored_name).filter("__write > 0").count()
        == rows_written
    )
    assert (
        len([path for path, _ in written if "/people/" in path]) == 1
        and len(target.state.folders) == 2
    )
    assert spark.table(target.full_name).filter("town = 'Ely'").count() == 100
    assert target.ignored.history().count() == 1
