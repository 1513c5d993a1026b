"""DuckDB reference SQL for the bookstore queries."""

from brookmill.plans.books.duckdb_sql import CURRENT_BOOKS
from brookmill.plans.orders.duckdb_sql import CLEANED_ORDERS, ORDERS_WITH_TIME

ORDERS_WITH_BOOK_IDS = f"""
    SELECT order_id, order_time, customer_id, quantity, total, [book.book_id FOR book IN books] AS books
    FROM ({ORDERS_WITH_TIME})
"""

BOOKS_SALES = f"""
    SELECT title, quantity
    FROM (SELECT quantity, unnest(books).book_id AS book_id FROM ({CLEANED_ORDERS}))
    JOIN ({CURRENT_BOOKS}) USING (book_id)
"""
