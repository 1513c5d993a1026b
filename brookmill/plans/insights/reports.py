"""Sales reports. Order lines are aggregated per book before joining to books, to avoid join skew from bestsellers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.functions.times import utc_date, utc_month
from brookmill.operators.picking import top_per_group
from brookmill.plans.customers.jobs import get_latest_countries
from brookmill.plans.orders.shapes import explode_book_quantities, filter_valid_orders


def get_dated_orders(orders: DataFrame) -> DataFrame:
    """Filter to orders with an ID and a timestamp, and add UTC `order_date` and `order_month` columns."""
    date_columns = {
        "order_date": utc_date("order_time"),
        "order_month": utc_month("order_time"),
    }
    return filter_valid_orders(orders).withColumns(date_columns)


def aggregate_copies_sold(
    orders: DataFrame, books: DataFrame, period_column: str
) -> DataFrame:
    """Sum positive quantities as `copies` per book and `order_date` or `order_month`, then join to `books`."""
    order_lines = explode_book_quantities(
        get_dated_orders(orders), period_column
    ).filter("quantity > 0")
    return (
        order_lines.groupBy("book_id", period_column)
        .agg(F.expr("sum(quantity) AS copies"))
        .join(books, "book_id")
    )


def aggregate_daily_totals_by_country(
    orders: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Aggregate orders, distinct buyers, copies and revenue per country and day.

    Each customer has one country, so pre-aggregating by customer and day both removes hot keys from the join
    and gives the distinct buyer count.
    """
    customer_daily_totals = (
        get_dated_orders(orders)
        .groupBy("customer_id", "order_date")
        .agg(
            F.expr("count(1) AS order_rows"),
            F.expr("sum(quantity) AS copies"),
            F.expr("sum(total) AS revenue"),
        )
    )
    return (
        customer_daily_totals.join(
            get_latest_countries(profiles), "customer_id", "left"
        )
        .groupBy("country", "order_date")
        .agg(
            F.expr("sum(order_rows) AS order_rows"),
            F.expr("count(customer_id) AS buyers"),
            F.expr("sum(copies) AS copies"),
            F.expr("sum(revenue) AS revenue"),
        )
    )


def rank_monthly_bestsellers(orders: DataFrame, books: DataFrame, k: int) -> DataFrame:
    """Return the top `k` books by copies sold per category and month, breaking ties by lowest book ID."""
    monthly_sales = aggregate_copies_sold(orders, books, "order_month")
    ranked = top_per_group(
        monthly_sales, ["order_month", "category"], "copies DESC, book_id", k
    )
    return ranked.select(
        "order_month", "category", "place", "book_id", "title", "copies"
    )
