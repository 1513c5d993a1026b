"""Models built on order data: co-purchase analysis, recommendations, customer segmentation and demand forecasting."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.operators import recommend
from brookmill.operators.centrality import page_rank
from brookmill.operators.cooccurrence import Baskets
from brookmill.operators.forecast import weekday_trend_forecast
from brookmill.operators.segments import assign_segments
from brookmill.plans.insights.reports import aggregate_copies_sold, get_dated_orders
from brookmill.plans.orders.shapes import explode_book_ids
from brookmill.session import materialize, run_concurrently, unique_name
from brookmill.tables import LogTable, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Period:
    """A date range of `days` UTC days beginning on `start`."""

    start: date
    days: int

    @property
    def end(self) -> date:
        """The exclusive end date."""
        return self.start + timedelta(days=self.days)


@dataclass(frozen=True)
class Recommendations:
    """Recommended books (`offers`), with holdout hit counts for the model and the bestseller baseline."""

    offers: DataFrame
    model_hits: int
    best_seller_hits: int

    def report_hits(self, warehouse: Warehouse) -> LogTable:
        """Log both hit counts and append them to the `recommendation_hits` table."""
        hits = {
            "model_hits": self.model_hits,
            "best_seller_hits": self.best_seller_hits,
        }
        logger.info("Later purchases foreseen: %s", hits)
        table = warehouse.log_table(
            "recommendation_hits", "model_hits BIGINT, best_seller_hits BIGINT"
        )
        table.record(unique_name("training"), [hits])
        return table


def get_top_copurchased_books(orders: DataFrame, k: int) -> DataFrame:
    """Return each book's top `k` co-purchased books, with the share of its orders containing both (`confidence`)."""
    return (
        Baskets(explode_book_ids(orders, "order_id"))
        .top_partners(k)
        .selectExpr(
            "item AS book_id",
            "place",
            "other AS other_book_id",
            "together",
            "together / baskets AS confidence",
        )
    )


def compute_copurchase_pagerank(orders: DataFrame) -> DataFrame:
    """Compute each book's degree (`neighbours`) and PageRank `score` in the co-purchase graph."""
    baskets = Baskets(explode_book_ids(orders, "order_id")).store()
    return (
        baskets.partner_counts()
        .join(page_rank(baskets), "item")
        .toDF("book_id", "neighbours", "score")
    )


def recommend_books(
    train_orders: DataFrame, holdout_orders: DataFrame, k: int
) -> Recommendations:
    """Train on `train_orders`, recommend `k` books to each of their customers, and evaluate on `holdout_orders`."""
    train_purchases = materialize(_extract_purchases(train_orders).distinct())
    popular_items = recommend.rank_by_popularity(train_purchases)
    holdout_purchases = _extract_purchases(holdout_orders).distinct()

    def train_and_evaluate() -> tuple[DataFrame, int]:
        recommendations = materialize(
            recommend.recommend(train_purchases, popular_items, k)
        )
        return recommendations, recommend.count_hits(recommendations, holdout_purchases)

    (recommendations, model_hits), best_seller_hits = run_concurrently(
        train_purchases.sparkSession,
        train_and_evaluate,
        lambda: recommend.count_hits(
            recommend.recommend_best_sellers(train_purchases, popular_items, k),
            holdout_purchases,
        ),
    )
    recommended_books = recommendations.selectExpr(
        "buyer AS customer_id", "place", "item AS book_id", "score"
    )
    return Recommendations(recommended_books, model_hits, best_seller_hits)


def segment_customers(
    orders: DataFrame, period: Period, num_segments: int
) -> DataFrame:
    """Segment the paying customers in `period` by recency, frequency and monetary value (RFM)."""
    period_filter = (
        f"order_date >= DATE '{period.start}' AND order_date < DATE '{period.end}'"
    )
    rfm_features = (
        get_dated_orders(orders)
        .filter(f"customer_id IS NOT NULL AND total > 0 AND {period_filter}")
        .groupBy("customer_id")
        .agg(
            F.expr(f"datediff(DATE '{period.end}', max(order_date)) AS idle_days"),
            F.expr("count(1) AS order_rows"),
            F.expr("sum(total) AS revenue"),
        )
    )
    return assign_segments(
        materialize(rfm_features), ["idle_days", "order_rows", "revenue"], num_segments
    )


def forecast_demand(
    orders: DataFrame, books: DataFrame, period: Period, horizon: int
) -> DataFrame:
    """Forecast daily `copies` sold per category for the `horizon` days after `period`."""
    daily_sales = aggregate_copies_sold(orders, books, "order_date")
    return weekday_trend_forecast(
        daily_sales,
        ["category"],
        "order_date",
        "copies",
        period.start,
        period.days,
        horizon,
    )


def _extract_purchases(orders: DataFrame) -> DataFrame:
    keyed_orders = orders.filter("order_id IS NOT NULL AND customer_id IS NOT NULL")
    return explode_book_ids(keyed_orders, "customer_id").toDF("buyer", "item")
