"""Compare every query whose result can be expressed in SQL against DuckDB."""

from itertools import pairwise

import pytest

from brookmill.plans.arrays import duckdb_sql as arrays_sql
from brookmill.plans.arrays import queries as arrays
from brookmill.plans.audits import duckdb_sql as audits_sql
from brookmill.plans.audits import queries as audits
from brookmill.plans.books import duckdb_sql as books_sql
from brookmill.plans.books import queries as books
from brookmill.plans.bookstore import duckdb_sql as bookstore_sql
from brookmill.plans.bookstore import queries as bookstore
from brookmill.plans.customers import duckdb_sql as customers_sql
from brookmill.plans.customers import queries as customers
from brookmill.plans.employees import duckdb_sql as employees_sql
from brookmill.plans.employees import queries as employees
from brookmill.plans.insights import duckdb_sql as insights_sql
from brookmill.plans.insights import queries as insights
from brookmill.plans.iot import duckdb_sql as iot_sql
from brookmill.plans.iot import queries as iot
from brookmill.plans.orders import duckdb_sql as orders_sql
from brookmill.plans.orders import queries as orders
from brookmill.plans.sales import duckdb_sql as sales_sql
from brookmill.plans.sales import queries as sales
from brookmill.plans.users import duckdb_sql as users_sql
from brookmill.plans.users import queries as users
from tests.compare import assert_matches_sql, rows_of
from tests.helpers import get_physical_plan

EXPECTED_SQL = {
    arrays.nested_transform_indexed: arrays_sql.VALUES_PLUS_INDEX_AND_KEY,
    arrays.nested_values_plus_one: arrays_sql.VALUES_PLUS_ONE,
    audits.change_feed_audit: audits_sql.FEED_PROBLEMS,
    audits.orphan_reference_audit: audits_sql.ORPHANS,
    audits.primary_key_audit: audits_sql.KEY_VIOLATIONS,
    books.book_price_history: books_sql.PRICE_PERIODS,
    books.books_net_changes: books_sql.NET_BOOK_CHANGES,
    books.late_change_report: books_sql.ARRIVALS_PER_DELIVERY,
    bookstore.books_sales_view: bookstore_sql.BOOKS_SALES,
    bookstore.bookstore_tables_load: bookstore_sql.ORDERS_WITH_BOOK_IDS,
    customers.customer_email_urls: customers_sql.EMAIL_URLS,
    customers.customer_identity_groups: customers_sql.IDENTITY_GROUPS,
    customers.customer_profile_flatten: customers_sql.FLAT_PROFILES,
    customers.customers_newer_wins_merge: customers_sql.LATEST_PROFILES,
    employees.employees_table_upkeep: employees_sql.ALL_EMPLOYEES,
    employees.name_lengths: employees_sql.NAME_LENGTHS,
    insights.book_copurchase_rank: insights_sql.COPURCHASE_SCORES,
    insights.books_bought_together: insights_sql.TOP_COPURCHASED_BOOKS,
    insights.category_demand_forecast: insights_sql.DEMAND_FORECAST,
    insights.category_monthly_bestsellers: insights_sql.MONTHLY_BESTSELLERS,
    insights.country_daily_orders: insights_sql.DAILY_TOTALS_BY_COUNTRY,
    insights.order_lines_price_as_of: insights_sql.LINES_WITH_LISTING,
    iot.iot_create_if_absent: iot_sql.ALL_DEVICES,
    iot.iot_merge_ambiguity_check: iot_sql.DUPLICATE_SOURCE_DEVICES,
    iot.iot_merge_insert_columns: iot_sql.MERGE_INSERTING_READINGS,
    iot.iot_merge_update_columns: iot_sql.MERGE_KEEPING_READINGS,
    orders.customer_totals_stream: orders_sql.CUSTOMER_TOTALS,
    orders.last_purchase_composite_cdc: orders_sql.LAST_PURCHASES,
    orders.order_book_lines: orders_sql.ORDER_LINES,
    orders.order_totals_reconcile: orders_sql.MISMATCHED_TOTALS,
    orders.orders_cleaned_stream: orders_sql.CLEANED_ORDERS,
    orders.orders_enriched_stream: orders_sql.ENRICHED_ORDERS,
    orders.orders_expect_fail_update: orders_sql.UPDATE_OUTCOMES,
    orders.orders_expect_metrics: orders_sql.RULE_TOTALS,
    orders.orders_expect_quarantine: orders_sql.QUARANTINED_ORDERS,
    orders.orders_hourly_stream: orders_sql.HOURLY_TOTALS,
    orders.orders_partitioned_upsert: orders_sql.LATEST_ORDERS_BY_MONTH,
    orders.orders_per_delivery: orders_sql.ORDERS_PER_BATCH,
    sales.sales_json_field_census: sales_sql.FIELD_TYPES,
    sales.sales_resent_file_audit: sales_sql.DUPLICATE_FILES,
    users.users_history_backfill: users_sql.USER_VERSIONS,
    users.users_latest_backfill: users_sql.LATEST_USERS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, duck, written, query):
    result_df = query(spark, data_dir)
    plans = get_physical_plan(result_df) + "".join(plan for _, plan in written)
    assert not [
        slow_operator
        for slow_operator in ("EvalPython", "CartesianProduct", "NestedLoopJoin")
        if slow_operator in plans
    ]
    assert_matches_sql(result_df, duck, EXPECTED_SQL[query])


def test_receipts_match_reference_sql_in_utc(spark, data_dir, duck, configure):
    configure("spark.sql.session.timeZone", "UTC")
    assert_matches_sql(
        orders.order_receipts(spark, data_dir), duck, orders_sql.RECEIPTS_IN_UTC
    )


def test_author_counts_share_one_refresh_timestamp(spark, data_dir, duck):
    counts_df = books.author_counts_state(spark, data_dir)
    assert_matches_sql(
        counts_df.drop("updated_time"), duck, books_sql.CURRENT_BOOKS_PER_AUTHOR
    )
    assert (
        counts_df.select("updated_time").distinct().count() == 1
        and counts_df.first().updated_time
    )


def test_sorts_books_by_author_without_dropping_rows(spark, data_dir, duck):
    sorted_df = books.books_sorted_by_author(spark, data_dir)
    assert_matches_sql(
        sorted_df.select("sort_position", "author"),
        duck,
        books_sql.AUTHOR_AT_EACH_POSITION,
    )
    assert_matches_sql(sorted_df.drop("sort_position"), duck, books_sql.CATALOG)


def test_write_history_counts_each_write(spark, data_dir, duck):
    history_df = iot.iot_write_history(spark, data_dir)
    assert_matches_sql(
        history_df.filter("written_at IS NOT NULL").drop("written_at"),
        duck,
        iot_sql.WRITE_COUNTS,
    )


def test_table_profile_counts_nulls_per_column(spark, data_dir, duck):
    profile_df = orders.orders_table_profile(spark, data_dir).filter(
        "file_count > 0 AND size_bytes > 0"
    )
    assert_matches_sql(
        profile_df.select("column_name", "null_count"),
        duck,
        orders_sql.NULLS_PER_COLUMN,
    )


def test_monthly_optimize_preserves_rows_and_skips_unchanged_months(
    spark, data_dir, duck
):
    report_df = orders.orders_monthly_optimize(spark, data_dir).filter(
        "files_after = 1 AND bytes_before > 0"
    )
    assert_matches_sql(
        report_df.drop("files_before", "bytes_before", "files_after"),
        duck,
        orders_sql.CONTENT_PER_MONTH,
    )


def test_merge_succeeds_after_clustering_target(spark, data_dir, duck):
    devices_df = iot.iot_merge_target_optimize(spark, data_dir)
    assert_matches_sql(
        devices_df.drop("file_no"), duck, iot_sql.DEVICES_AFTER_TWO_MERGES
    )
    file_device_pairs = sorted(
        rows_of(devices_df.select("file_no", "device_id").dropna())
    )
    assert (
        all(
            previous[1] <= current[1]
            for previous, current in pairwise(file_device_pairs)
        )
        and file_device_pairs[-1][0] >= 4
    )
