"""Report and model queries that run against a dataset directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from brookmill.operators.sketches import approx_distinct_per_period, approx_quantiles
from brookmill.plans.books.jobs import compute_current_books, with_listing_as_of
from brookmill.plans.datasets import BATCH_NO_COLUMN, read_dataset
from brookmill.plans.insights import models, reports
from brookmill.plans.orders.shapes import explode_book_quantities, with_order_time
from brookmill.tables import scratch_warehouse

# Defaults for the model training period and the last batch in the recommender's training set.
TRADING_PERIOD = models.Period(date(2024, 1, 1), days=180)
LAST_TRAINING_BATCH = 8


def country_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the gold table of orders, buyers and revenue per country and day."""
    profiles = read_dataset(spark, data_dir, "customer_profiles")
    table = scratch_warehouse(spark, "insights").table(
        "country_daily_orders", "Orders and takings per country and day"
    )
    table.replace(
        reports.aggregate_daily_totals_by_country(
            _read_orders(spark, data_dir), profiles
        )
    )
    return table.read()


def category_monthly_bestsellers(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the `k` best-selling current books per category and month."""
    return reports.rank_monthly_bestsellers(
        _read_orders(spark, data_dir), _read_current_books(spark, data_dir), k
    )


def order_lines_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with the book's title and list price as of the order time."""
    orders = with_order_time(
        _read_orders(spark, data_dir).filter("order_id IS NOT NULL")
    )
    order_lines = explode_book_quantities(orders, "order_id", "order_time")
    return with_listing_as_of(
        order_lines, read_dataset(spark, data_dir, "book_changes"), "order_time"
    )


def distinct_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct buyer counts per day, per month and overall."""
    orders = reports.get_dated_orders(_read_orders(spark, data_dir)).filter(
        "customer_id IS NOT NULL"
    )
    estimates = approx_distinct_per_period(
        orders, "order_date", "customer_id", "buyers"
    )
    return estimates.withColumnRenamed("row_count", "order_rows")


def order_total_quantiles_approx(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate percentiles of order totals per month, to monitor incoming data for drift."""
    orders = reports.get_dated_orders(_read_orders(spark, data_dir)).filter(
        "total IS NOT NULL"
    )
    estimates = approx_quantiles(
        orders, ["order_month"], "total", percentiles, "total_at"
    )
    return estimates.withColumnRenamed("row_count", "order_rows")


def books_bought_together(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` co-purchased books for each book."""
    return models.get_top_copurchased_books(_read_orders(spark, data_dir), k)


def book_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's PageRank centrality in the co-purchase graph."""
    return models.compute_copurchase_pagerank(_read_orders(spark, data_dir))


def book_recommendations(
    spark: SparkSession,
    data_dir: str,
    last_training_batch: int = LAST_TRAINING_BATCH,
    k: int = 10,
) -> DataFrame:
    """Recommend `k` books per customer and record the hit counts on the holdout batches."""
    orders = _read_orders(spark, data_dir)
    train_orders = orders.filter(f"{BATCH_NO_COLUMN} <= {last_training_batch}")
    holdout_orders = orders.filter(f"{BATCH_NO_COLUMN} > {last_training_batch}")
    result = models.recommend_books(train_orders, holdout_orders, k)
    result.report_hits(scratch_warehouse(spark, "insights"))
    return result.offers


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    period: models.Period = TRADING_PERIOD,
    num_segments: int = 5,
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM)."""
    return models.segment_customers(_read_orders(spark, data_dir), period, num_segments)


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    period: models.Period = TRADING_PERIOD,
    horizon: int = 14,
) -> DataFrame:
    """Forecast copies sold per category for the `horizon` days after `period`, using trend and weekday seasonality."""
    return models.forecast_demand(
        _read_orders(spark, data_dir),
        _read_current_books(spark, data_dir),
        period,
        horizon,
    )


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "order_feed")


def _read_current_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_current_books(read_dataset(spark, data_dir, "book_changes"))
