"""Check invariants and error bounds for estimates, models and file layouts that have no single correct result."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import islice

import numpy as np

from brookmill.plans.arrays.queries import seeded_random_arrays
from brookmill.plans.audits.duckdb_sql import ROWS_PER_KEY
from brookmill.plans.audits.queries import hot_keys_approx
from brookmill.plans.bookstore.queries import stream_status_monitor
from brookmill.plans.datasets import read_dataset
from brookmill.plans.employees.duckdb_sql import ALL_EMPLOYEES
from brookmill.plans.employees.queries import employees_zorder_cluster
from brookmill.plans.insights import duckdb_sql as exact
from brookmill.plans.insights import queries as insights
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    mean_file_range_coverage,
    open_datasets,
    rows_of,
)


def test_buyer_estimates_are_within_five_percent(spark, data_dir, duck):
    estimates = {
        period: counts
        for period, *counts in rows_of(insights.distinct_buyers_approx(spark, data_dir))
    }
    for period, order_count, exact_buyers in duck.sql(exact.EXACT_BUYERS).fetchall():
        actual_order_count, estimated_buyers = estimates.pop(period)
        assert actual_order_count == order_count and abs(
            estimated_buyers - exact_buyers
        ) <= max(2, 0.05 * exact_buyers)
    assert not estimates


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir, duck):
    totals_by_month = dict(duck.sql(exact.SORTED_TOTALS_PER_MONTH).fetchall())
    estimates = rows_of(insights.order_total_quantiles_approx(spark, data_dir))
    assert len(estimates) == 3 * len(totals_by_month)
    for month, percentile, order_count, total in estimates:
        ranks = range(
            bisect_left(totals_by_month[month], total) + 1,
            bisect_right(totals_by_month[month], total) + 1,
        )
        assert order_count == len(totals_by_month[month])
        assert any(
            abs(rank - order_count * percentile / 100) <= 1 + order_count / 200
            for rank in ranks
        )


def test_detects_all_hot_keys_and_excludes_infrequent_keys(spark, data_dir, duck):
    hot_keys = {
        (feed, key): counts
        for feed, key, *counts in rows_of(hot_keys_approx(spark, data_dir))
    }
    for feed, key, feed_rows, key_rows in duck.sql(ROWS_PER_KEY).fetchall():
        if counts := hot_keys.pop((feed, key), None):
            assert (
                counts[0] == feed_rows
                and abs(counts[1] - key_rows) <= 0.005 * feed_rows <= key_rows
            )
        else:
            assert key_rows < 0.01 * feed_rows
    assert not hot_keys


def test_recommendations_exclude_purchased_books_and_beat_best_seller_baseline(
    spark, data_dir, duck
):
    training_purchases = defaultdict(set)
    holdout_purchases = set()
    recommendations = defaultdict(list)
    for customer, book, is_holdout in duck.sql(exact.PURCHASES).fetchall():
        if is_holdout:
            holdout_purchases.add((customer, book))
        else:
            training_purchases[customer].add(book)
    for customer, *recommendation in sorted(
        rows_of(insights.book_recommendations(spark, data_dir))
    ):
        recommendations[customer].append(recommendation)
    buyer_counts = Counter(
        book for books in training_purchases.values() for book in books
    )
    best_sellers = sorted(buyer_counts, key=lambda book: (-buyer_counts[book], book))

    hits = baseline_hits = 0
    for customer, purchased_books in training_purchases.items():
        baseline = list(
            islice((book for book in best_sellers if book not in purchased_books), 10)
        )
        ranks, books, scores = zip(*recommendations.pop(customer), strict=True)
        assert ranks == tuple(range(1, len(baseline) + 1)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(books) & buyer_counts.keys() - purchased_books) == len(baseline)
        hits += sum((customer, book) in holdout_purchases for book in books)
        baseline_hits += sum((customer, book) in holdout_purchases for book in baseline)
    assert not recommendations
    assert len(training_purchases) < 1_000 or hits >= 1.8 * baseline_hits


def test_segments_have_low_variance_and_assign_customers_to_nearest_centroid(
    spark, data_dir, duck
):
    segmented_df = insights.customer_segments(spark, data_dir)
    assert_matches_sql(segmented_df.drop("segment"), duck, exact.CUSTOMER_RFM)
    rows = np.array(rows_of(segmented_df))
    if len(rows) >= 100:
        log_features = np.log1p(rows[:, 1:4])
        labels = rows[:, 4].astype(int)
        scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
            axis=0
        )
        assert set(labels) == set(range(5))
        centroids = np.array(
            [scaled_features[labels == label].mean(axis=0) for label in range(5)]
        )
        squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
        assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.40 * (
            scaled_features**2
        ).sum()


def test_zorder_clustering_enables_file_skipping_on_both_columns(spark, sample_dir):
    clustered_df = employees_zorder_cluster(spark, sample_dir)
    assert_matches_sql(
        clustered_df.drop("file_no"), open_datasets(sample_dir), ALL_EMPLOYEES
    )
    rows_by_file = defaultdict(list)
    for row in rows_of(clustered_df):
        rows_by_file[row[3]].append(row)
    assert sorted(rows_by_file) == list(range(1, 17))
    assert (
        mean_file_range_coverage(rows_by_file.values(), 0) < 0.6
        and mean_file_range_coverage(rows_by_file.values(), 2) < 0.6
    )


def test_seeded_arrays_are_deterministic_and_uniform(spark, sample_dir):
    rows = sorted(rows_of(seeded_random_arrays(spark, sample_dir)))
    assert rows == sorted(rows_of(seeded_random_arrays(spark, sample_dir)))
    assert [key for key, *_ in rows] == list(
        range(read_dataset(spark, sample_dir, "nested_data").count())
    )
    assert all(nested == (flat[:2], flat[2:]) for _, flat, nested in rows)
    for samples in zip(*(flat for _, flat, _ in rows), strict=True):
        assert (
            set(samples) == set(range(100))
            and abs(np.mean(samples) - 49.5) < 150 / len(samples) ** 0.5
        )


def test_monitor_reports_both_streams_running_then_stopped(spark, sample_dir):
    datasets_by_stream = {
        "author_counts": "book_catalog",
        "orders_hourly": "order_feed",
    }
    assert_rows(
        stream_status_monitor(spark, sample_dir).select(
            "moment", "stream_name", "is_active", "input_rows"
        ),
        [
            (
                phase,
                stream,
                phase == "running",
                read_dataset(spark, sample_dir, dataset).count(),
            )
            for stream, dataset in datasets_by_stream.items()
            for phase in ("running", "stopped")
        ],
    )
