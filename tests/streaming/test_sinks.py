from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from brookmill.operators.merge import Merge
from brookmill.operators.quality import ValidatedTable, Rule
from brookmill.skew import SALT_COLUMN, lookup_join
from brookmill.streaming.monitor import (
    list_active_streams,
    await_input,
    catch_up,
    running,
    stop_streams,
    get_stream_status,
)
from brookmill.streaming.progress import LoggedGroupCounter
from brookmill.streaming.rebuild import append_rebuildable
from brookmill.streaming.sinks import (
    append_validated_stream,
    append_stream,
    overwrite_with_aggregate,
    upsert_aggregate,
)
from brookmill.streaming.upserts import (
    append_deduplicated,
    merge_stream,
    route_late_rows,
)
from tests.compare import assert_rows
from tests.helpers import ParquetStreamSource, failing_writes_to, delete_last_commit


@pytest.fixture
def feed(spark, tmp_path):
    return ParquetStreamSource(spark, tmp_path / "feed", "k INT, n INT, d INT")


def test_stream_reads_table_inserts_and_joins_static_lookup(warehouse, frame):
    source = warehouse.table("source").create("k INT")
    target = warehouse.table("copy")
    source.insert(frame("k INT", [(1,), (None,)]))
    enriched_df = lookup_join(
        source.stream(), frame("k INT, label STRING", [(1, "one")]), ["k"]
    )
    with running(append_stream(enriched_df, target, "50 milliseconds")) as query:
        catch_up(query)
        source.insert(frame("k INT", [(1,)]))
        catch_up(query)
    assert_rows(target.read(), [(1, "one"), (1, "one"), (None, None)])


def test_stream_join_is_salted_using_hot_keys_from_reference_data(
    feed, warehouse, frame, spark, as_if_large
):
    reference_df = spark.range(200).selectExpr("1 AS k")
    table = warehouse.table("labelled")
    feed.send(*[(1, n, 1) for n in range(50)], (2, 0, 1))
    enriched_df = lookup_join(
        feed.stream,
        frame("k INT, label STRING", [(1, "hot")]),
        ["k"],
        like=reference_df,
    )
    append_stream(enriched_df, table).awaitTermination()
    assert SALT_COLUMN in enriched_df._jdf.queryExecution().analyzed().toString()
    assert_rows(table.read(), [*[(1, n, 1, "hot") for n in range(50)], (2, 0, 1, None)])


def test_complete_mode_aggregate_resumes_with_different_trigger(feed, warehouse, spark):
    table = warehouse.table("counts")
    counts_df = feed.stream.groupBy("k").count()
    feed.send((1, 0, 1), (None, 0, 1))
    with running(overwrite_with_aggregate(counts_df, table, "4 seconds")) as query:
        await_input(query, 2)
    assert_rows(spark.table(table.full_name), [(1, 1), (None, 1)])

    feed.send((1, 0, 2))
    resumed_query = overwrite_with_aggregate(counts_df, table)
    resumed_query.awaitTermination()
    assert sum(progress.numInputRows for progress in resumed_query.recentProgress) == 1
    assert_rows(spark.table(table.full_name), [(1, 2), (None, 1)])


def test_upsert_aggregate_does_not_double_count_on_replay(feed, reopen, any_size):
    for rows in (
        [(key or None, 1, 1) for key in range(30)],
        [(None, -5, 2), (99, 1, 2)],
        [(1, -5, 3)],
    ):
        feed.send(*rows)
        table = reopen().keyed_table("sums", ["k"])
        upsert_aggregate(feed.stream.groupBy("k").sum("n"), table).awaitTermination()
        delete_last_commit(table.warehouse, "sums")
    assert_rows(
        table.read(),
        [(None, -4), (1, -4), (99, 1), *[(key, 1) for key in range(2, 30)]],
    )


def test_rule_metrics_are_correct_after_failure_and_replay(feed, warehouse):
    target = ValidatedTable(
        warehouse.table("clean"), [Rule("has_key", "k IS NOT NULL", "drop")]
    )

    def run_stream():
        append_validated_stream(
            feed.stream, lambda df: df.select("k"), target
        ).awaitTermination()

    feed.send((1, 0, 1), (None, 0, 1))
    with failing_writes_to("clean"):
        run_stream()
    run_stream()
    delete_last_commit(warehouse, "clean")
    feed.send((2, 0, 2))
    run_stream()
    assert_rows(target.table.read(), [(1,), (2,)])
    assert_rows(target.totals(), [("clean", "has_key", "drop", 2, 1)])


def test_fail_rule_violation_stops_stream(feed, warehouse):
    target = ValidatedTable(
        warehouse.table("clean"), [Rule("has_key", "k IS NOT NULL", "fail")]
    )
    feed.send((1, 0, 1), (None, 0, 1))
    with pytest.raises(StreamingQueryException, match="has_key"):
        append_validated_stream(feed.stream, lambda df: df, target).awaitTermination()
    assert target.table.read().count() == 0


def test_merge_stream_applies_deliveries_in_order_exactly_once(feed, warehouse):
    table = warehouse.keyed_table("digits", ["k"]).create("k INT, n INT")
    null_key_table = warehouse.table("keyless")
    merge_spec = Merge(["k"], update={"n": "target.n * 10 + source.n"}, newest_by=["n"])
    feed.send((1, 3, 3), (1, 1, 1), (1, 0, 2), (1, 2, 2), (None, 9, 2))
    merge_stream(
        feed.stream, table, merge_spec, null_key_table, delivery="d"
    ).awaitTermination()
    delete_last_commit(warehouse, "digits")
    feed.send((1, 4, 4))
    merge_stream(
        feed.stream, table, merge_spec, null_key_table, delivery="d"
    ).awaitTermination()
    assert_rows(table.read(), [(1, 1234)])
    assert_rows(null_key_table.read(), [(None, 9, 2)])


def test_append_deduplicated_keeps_first_row_per_key(feed, reopen, written, configure):
    configure("spark.sql.maxMetadataStringLength", 1_000)
    for rows in (
        [(1, None, 1), (1, 5, 1), (1, 0, 2), (None, 0, 1)],
        [(1, 0, 3), (2, None, 3)],
    ):
        feed.send(*rows)
        table = reopen().table("once")
        append_deduplicated(feed.stream, table, ["k"], ["d", "n"]).awaitTermination()
        delete_last_commit(table.warehouse, "once")
    assert_rows(table.read(), [(1, 5, 1), (2, None, 3)])
    assert_rows(
        table.history().select("operation"), [("CREATE",), ("APPEND",), ("APPEND",)]
    )
    assert not any("/once/data" in plan for _, plan in written)


@pytest.mark.parametrize("broken_table", ["late", "on_time"])
def test_late_rows_are_routed_using_watermark_from_earlier_deliveries(
    spark, reopen, tmp_path, broken_table
):
    source = ParquetStreamSource(
        spark, tmp_path / "feed", "name STRING, at TIMESTAMP, d INT"
    )

    def send_events(*rows):
        source.send(
            *[
                (name, seconds and datetime.fromtimestamp(seconds, UTC), d)
                for name, seconds, d in rows
            ]
        )

    def run_stream():
        warehouse = reopen()
        tables = warehouse.table("on_time"), warehouse.table("late")
        route_late_rows(
            source.stream, "at", timedelta(seconds=10), *tables, delivery="d"
        ).awaitTermination()
        return tables

    send_events(
        ("timeless", None, 1),
        ("newest", 100, 2),
        ("same delivery", 1, 2),
        ("at the limit", 90, 3),
        ("late", 89, 3),
    )
    with failing_writes_to(broken_table):
        run_stream()
    run_stream()
    send_events(
        ("late after restart", 50, 4),
        ("newer", 500, 4),
        ("timeless", None, 5),
        ("behind newer", 100, 5),
    )
    on_time, late = run_stream()
    assert_rows(
        late.read().select("name", "seconds_behind"),
        [("late", 11), ("late after restart", 50), ("behind newer", 400)],
    )
    assert on_time.read().count() == 6


def test_full_refresh_reprocesses_all_rows_and_later_runs_are_incremental(
    feed, warehouse
):
    table = warehouse.table("labelled")

    def run_stream(label, **options):
        append_rebuildable(
            feed.stream,
            lambda df: df.selectExpr("k", f"'{label}' AS label"),
            table,
            **options,
        ).awaitTermination()

    feed.send((1, 0, 1))
    run_stream("first")
    with failing_writes_to("labelled"):
        run_stream("lost", full_refresh=True)
    feed.send((2, 0, 2))
    run_stream("second")
    assert_rows(table.read(), [(1, "first"), (2, "second")])
    run_stream("rebuilt", full_refresh=True)
    feed.send((3, 0, 3))
    run_stream("after")
    assert_rows(table.read(), [(1, "rebuilt"), (2, "rebuilt"), (3, "after")])


def test_progress_is_logged_once_per_micro_batch(feed, reopen):
    def run_stream():
        counter = LoggedGroupCounter(reopen(), "counts", ["k"], "d")
        counter.start(feed.stream).awaitTermination()
        return counter

    feed.send((1, 0, 1), (1, 0, 1), (None, 0, 1))
    with failing_writes_to("counts"):
        run_stream()
    delete_last_commit(run_stream().counts.warehouse, "counts")
    feed.send((1, 0, 4), (2, 0, 4))
    log_df = run_stream().log.read()
    assert_rows(
        log_df.filter("duration_ms >= 0").drop("duration_ms"),
        [(1, 3, 3, 2), (4, 2, 5, 3)],
    )


def test_monitor_reports_status_and_stops_selected_streams(feed, warehouse, spark):
    feed.send((1, 0, 1), (2, 0, 1), (2, 0, 1))
    count_query = overwrite_with_aggregate(
        feed.stream.groupBy("k").count(), warehouse.table("counts"), "50 milliseconds"
    )
    with running(count_query), running(
        append_stream(feed.stream, warehouse.table("raw"), "50 milliseconds")
    ) as append_query:
        catch_up(count_query)
        catch_up(append_query)
        status_df = get_stream_status(spark).select(
            "stream_name", "is_active", "input_rows", "state_rows"
        )
        assert_rows(
            status_df, [(count_query.name, True, 3, 2), (append_query.name, True, 3, 0)]
        )
        stop_streams(spark, f"{warehouse.database}.counts")
        assert [query.name for query in list_active_streams(spark)] == [
            append_query.name
        ]
