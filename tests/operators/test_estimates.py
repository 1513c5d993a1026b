import random
from collections import Counter
from datetime import date, timedelta

import numpy as np

from brookmill.operators import recommend
from brookmill.operators.forecast import weekday_trend_forecast
from brookmill.operators.segments import assign_segments
from brookmill.operators.sketches import (
    approx_distinct_per_period,
    find_heavy_hitters,
    approx_quantiles,
)
from tests.compare import assert_rows, rows_of
from tests.helpers import measure_shuffle_row_counts


def test_distinct_counts_roll_up_without_double_counting(spark):
    df = spark.range(120_000).selectExpr(
        "date_add(DATE '2024-01-30', CAST(id DIV 40000 AS INT)) AS day",
        "id % 50000 AS v",
    )
    actual = {
        period: metrics
        for period, *metrics in rows_of(approx_distinct_per_period(df, "day", "v", "n"))
    }
    expected = {
        "2024-01-30": 40_000,
        "2024-01-31": 40_000,
        "2024-02-01": 40_000,
        "2024-01": 50_000,
        "2024-02": 40_000,
        "all": 50_000,
    }
    assert actual.keys() == expected.keys() and actual["all"][0] == 120_000
    assert all(
        abs(actual[period][1] - count) < 0.04 * count
        for period, count in expected.items()
    )


def test_approx_quantiles_are_within_rank_tolerance(spark):
    df = spark.range(100_000).selectExpr("'all' AS g", "id * 7919 % 100000 AS v")
    for _, percentile, row_count, value in rows_of(
        approx_quantiles(df, ["g"], "v", [50, 90, 99], "at")
    ):
        assert row_count == 100_000 and abs(value - 1_000 * percentile) <= 100


def test_finds_heavy_hitters_among_many_rare_keys(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 2 = 0 THEN -3 ELSE id END AS k"
    df = (
        spark.range(200_000)
        .selectExpr(key_expr)
        .union(spark.range(50_000).selectExpr("NULL"))
    )
    actual = {
        key: metrics for key, *metrics in rows_of(find_heavy_hitters(df, "k", 0.01))
    }
    assert (
        actual.keys() == {-1, -3}
        and actual[-1][0] == 200_000
        and abs(actual[-1][1] - 2_000) < 500
    )
    assert find_heavy_hitters(df.filter("k IS NULL"), "k", 0.01).count() == 0


def test_forecast_matches_numpy_least_squares_fit(frame):
    rng = random.Random(6)
    start = date(2024, 1, 1)
    days = 31
    sales = [
        (rng.choice(["a", None]), rng.randrange(-3, days + 3), rng.randrange(1, 9))
        for _ in range(60)
    ]
    design_matrix = np.array(
        [[t, *(t % 7 == weekday for weekday in range(7))] for t in range(days + 9)],
        dtype=float,
    )
    expected = []
    for series in ("a", None):
        daily_totals = [
            sum(n for name, day, n in sales if (name, day) == (series, t))
            for t in range(days)
        ]
        fitted = design_matrix @ np.linalg.lstsq(design_matrix[:days], daily_totals)[0]
        expected += [
            (series, start + timedelta(t), float(fitted[t]))
            for t in range(days, days + 9)
        ]

    df = frame(
        "name STRING, day DATE, n INT",
        [(name, start + timedelta(t), n) for name, t, n in sales],
    )
    assert_rows(
        weekday_trend_forecast(df, ["name"], "day", "n", start, days, 9), expected
    )


def test_segmentation_recovers_well_separated_clusters(frame):
    rng = random.Random(7)
    rows = [
        (label, 100.0**label * rng.uniform(1, 1.2), 5)
        for label in range(3)
        for _ in range(40)
    ]
    segmented_df = assign_segments(
        frame("truth INT, spent DOUBLE, constant INT", rows), ["spent", "constant"], 3
    )
    pairs = set(rows_of(segmented_df.select("truth", "segment")))
    assert len(pairs) == 3 and {segment for _, segment in pairs} == {0, 1, 2}


def test_segmentation_handles_fewer_points_than_segments(frame):
    assert_rows(
        assign_segments(frame("n INT", [(1,), (1,)]), ["n"], 5), [(1, 0), (1, 0)]
    )
    assert assign_segments(frame("n INT", []), ["n"], 5).count() == 0


def test_recommendations_beat_popularity_baseline_on_holdout_set(frame, any_size):
    rng = random.Random(8)
    train_rows = []
    holdout_rows = []
    for buyer in range(300):
        *train_items, holdout_item = (
            10 * (buyer % 10) + n for n in rng.sample(range(6), 4)
        )
        train_rows += [(buyer, item) for item in train_items]
        holdout_rows.append((buyer, holdout_item))
    train_df = frame("buyer INT, item INT", train_rows)
    holdout_df = frame("buyer INT, item INT", holdout_rows)
    popularity_df = recommend.rank_by_popularity(train_df)
    assert (
        recommend.count_hits(
            recommend.recommend(train_df, popularity_df, 3), holdout_df
        )
        == 300
    )
    assert (
        recommend.count_hits(
            recommend.recommend_best_sellers(train_df, popularity_df, 3), holdout_df
        )
        < 60
    )


def test_recommends_all_unpurchased_items_when_few_remain(frame):
    rows = [
        *[(1, item) for item in range(1_500)],
        (2, 1_500),
        (2, 1_501),
        *[(3, item) for item in range(1_502)],
    ]
    purchases = frame("buyer INT, item INT", rows)
    actual = rows_of(
        recommend.recommend(
            purchases, recommend.rank_by_popularity(purchases), 3
        ).select("buyer", "item")
    )
    assert Counter(buyer for buyer, _ in actual) == {1: 2, 2: 3} and not set(
        actual
    ) & set(rows)


def test_recommendations_do_not_shuffle_unaggregated_scores(spark):
    purchases = spark.range(4_000).selectExpr(
        "id DIV 10 AS buyer", "pmod(hash(id), 50) * 10 + id % 10 AS item"
    )
    recommendations = recommend.recommend(
        purchases, recommend.rank_by_popularity(purchases), 10
    )
    assert 0 < sum(measure_shuffle_row_counts(recommendations)) < 3 * purchases.count()


def test_recommendations_are_independent_of_partitioning(spark, request):
    purchases = (
        spark.range(900)
        .selectExpr("IF(id % 3 = 0, 0, id % 70) AS buyer", "hash(id) % 60 AS item")
        .distinct()
    )
    expected = rows_of(
        recommend.recommend(purchases, recommend.rank_by_popularity(purchases), 3)
    )
    request.getfixturevalue("as_if_large")
    actual = rows_of(
        recommend.recommend(
            purchases.repartition(5), recommend.rank_by_popularity(purchases), 3
        )
    )
    assert set(actual) == set(expected)
