"""DuckDB SQL equivalents of the order queries."""

from brookmill.plans.customers.duckdb_sql import FLAT_PROFILES

ORDERS_WITH_TIME = """
    SELECT *, CASE WHEN order_timestamp BETWEEN -62135596800 AND 253402300799
                   THEN make_timestamp(order_timestamp * 1000000) END AS order_time
    FROM order_feed
"""

VALID_ORDERS = (
    f"FROM ({ORDERS_WITH_TIME}) WHERE order_id IS NOT NULL AND order_time IS NOT NULL"
)

ORDER_AGGREGATES = (
    "count(*) AS order_rows, sum(quantity)::BIGINT AS copies, sum(total) AS revenue"
)

ORDER_LINES = """
    SELECT order_id, customer_id, line_no::INT AS line_no, book.book_id, book.quantity, book.subtotal
    FROM (SELECT order_id, customer_id, unnest(books) AS book, generate_subscripts(books, 1) AS line_no FROM order_feed)
"""

ENRICHED_ORDERS = f"""
    SELECT order_id, quantity, customer_id, first_name AS f_name, last_name AS l_name, order_time AS order_timestamp,
           books, country
    FROM ({ORDERS_WITH_TIME}) LEFT JOIN ({FLAT_PROFILES}) USING (customer_id)
"""

CLEANED_ORDERS = f"FROM ({ENRICHED_ORDERS}) WHERE order_id IS NOT NULL"

RULE_TOTALS = " UNION ALL ".join(
    f"""
    SELECT 'orders_cleaned' AS dataset, '{name}' AS rule_name, '{action}' AS action,
           count(*) FILTER ({condition}) AS passed, count(*) - passed AS failed
    FROM ({ENRICHED_ORDERS})
    """
    for name, action, condition in [
        ("valid_order_number", "drop", "order_id IS NOT NULL"),
        ("positive_quantity", "warn", "quantity > 0"),
        ("has_books", "warn", "len(books) > 0"),
        ("known_country", "warn", "country IS NOT NULL"),
    ]
)

QUARANTINED_ORDERS = """
    SELECT * EXCLUDE (books),
           concat_ws(',', if(len(books) > 0, NULL, 'has_books'), if(quantity > 0, NULL, 'positive_quantity'),
                     if(order_id IS NULL, 'valid_order_number', NULL)) AS broken_rules
    FROM order_feed WHERE broken_rules <> ''
"""

UPDATE_OUTCOMES = """
    WITH deliveries AS (
        SELECT batch_no, count(*) AS delivered, count(*) - count(order_id) AS bad,
               min(batch_no) FILTER (count(*) > count(order_id)) OVER () AS first_bad
        FROM order_feed GROUP BY batch_no)
    SELECT batch_no,
           CASE WHEN batch_no = first_bad THEN 'failed' WHEN batch_no > first_bad THEN 'blocked' ELSE 'committed' END
               AS status,
           if(batch_no > first_bad, NULL, bad) AS violations,
           sum(if(batch_no >= first_bad, 0, delivered)) OVER (ORDER BY batch_no)::BIGINT AS table_rows
    FROM deliveries
"""

MISMATCHED_TOTALS = """
    SELECT order_id, quantity, total,
           coalesce(list_sum([book.quantity FOR book IN books]), 0)::BIGINT AS books_quantity,
           coalesce(list_sum([book.subtotal FOR book IN books]), 0) AS books_total,
           coalesce(quantity = books_quantity, false) AS quantity_ok,
           coalesce(abs(total - books_total) <= 0.005, false) AS total_ok
    FROM order_feed WHERE NOT (quantity_ok AND total_ok)
"""

HOURLY_TOTALS = f"SELECT date_trunc('hour', order_time) AS hour_start, {ORDER_AGGREGATES} FROM ({VALID_ORDERS}) GROUP BY ALL"

CUSTOMER_TOTALS = f"""
    SELECT customer_id, {ORDER_AGGREGATES}, min(order_time) AS first_order, max(order_time) AS last_order
    FROM ({ORDERS_WITH_TIME}) WHERE order_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
"""

LAST_PURCHASES = """
    SELECT customer_id, book_id, order_timestamp, order_id, quantity, subtotal
    FROM (SELECT customer_id, order_timestamp, order_id, unnest(books, recursive := true) FROM order_feed)
    WHERE COLUMNS(['customer_id', 'book_id', 'order_timestamp', 'order_id']) IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, book_id
        ORDER BY order_timestamp DESC, order_id DESC, quantity DESC NULLS LAST, subtotal DESC NULLS LAST)
"""

LATEST_ORDERS_BY_MONTH = f"""
    SELECT order_id, order_timestamp, customer_id, quantity, total,
           coalesce(strftime(order_time, '%Y-%m'), 'unknown') AS order_month
    FROM ({ORDERS_WITH_TIME}) WHERE order_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY batch_no DESC, order_timestamp DESC NULLS LAST, total DESC NULLS LAST, quantity DESC NULLS LAST,
                 customer_id DESC NULLS LAST)
"""

RECEIPTS_IN_UTC = f"""
    SELECT order_id, strftime(order_time, '%Y-%m-%d %H:%M:%S') AS ordered_at, order_time::DATE::VARCHAR AS ordered_on,
           books[1].book_id AS first_book_id, json_object('lines', len(books), 'copies', quantity)::VARCHAR AS counts
    FROM ({ORDERS_WITH_TIME})
"""

ORDERS_PER_BATCH = """
    SELECT batch_no, count(*) AS order_rows, count(*) FILTER (order_id IS NULL) AS without_id
    FROM order_feed GROUP BY batch_no
"""

NULLS_PER_COLUMN = """
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM order_feed) ON COLUMNS(*) INTO NAME column_name VALUE null_count
"""

CONTENT_PER_MONTH = f"""
    SELECT coalesce(strftime(order_time, '%Y-%m'), 'unknown') AS order_month, count(*) AS row_count,
           count(DISTINCT order_id) AS order_ids, coalesce(sum(len(books)), 0)::BIGINT AS book_elements,
           max(batch_no) <= 9 AS untouched
    FROM ({ORDERS_WITH_TIME}) GROUP BY ALL
"""
