"""DuckDB reference SQL for the reports and models, including exact baselines for approximate results."""

from brookmill.plans.books.duckdb_sql import VALID_BOOK_CHANGES, CURRENT_BOOKS
from brookmill.plans.customers.duckdb_sql import latest_countries_sql
from brookmill.plans.orders.duckdb_sql import ORDERS_WITH_TIME, VALID_ORDERS

_SOLD_LINES = f"""
    FROM (SELECT order_time, unnest(books, recursive := true) FROM ({VALID_ORDERS}))
    JOIN ({CURRENT_BOOKS}) USING (book_id) WHERE quantity > 0
"""

_COPURCHASE_CTES = """
    baskets AS (
        SELECT DISTINCT * FROM (SELECT order_id, unnest(books).book_id AS book_id FROM order_feed)
        WHERE order_id IS NOT NULL AND book_id IS NOT NULL),
    pairs AS MATERIALIZED (
        SELECT a.book_id, b.book_id AS other_book_id, count(*) AS together
        FROM baskets AS a JOIN baskets AS b ON a.order_id = b.order_id AND a.book_id <> b.book_id GROUP BY ALL)
"""

DAILY_TOTALS_BY_COUNTRY = f"""
    SELECT country, order_time::DATE AS order_date, count(*) AS order_rows, count(DISTINCT customer_id) AS buyers,
           sum(quantity)::BIGINT AS copies, sum(total) AS revenue
    FROM ({VALID_ORDERS}) LEFT JOIN ({latest_countries_sql()}) USING (customer_id) GROUP BY ALL
"""

MONTHLY_BESTSELLERS = f"""
    SELECT order_month, category,
           row_number() OVER (PARTITION BY order_month, category ORDER BY copies DESC, book_id)::INT AS place,
           book_id, title, copies
    FROM (SELECT strftime(order_time, '%Y-%m') AS order_month, category, book_id, title, sum(quantity)::BIGINT AS copies
          FROM ({_SOLD_LINES}) GROUP BY ALL)
    QUALIFY place <= 10
"""

LINES_WITH_LISTING = f"""
    SELECT order_id, order_time, line.book_id, quantity, coalesce(NOT deleted, false) AS listed,
           if(listed, title, NULL) AS title, if(listed, price, NULL) AS price
    FROM (SELECT order_id, order_time, unnest(books, recursive := true) FROM ({ORDERS_WITH_TIME})) AS line
    ASOF LEFT JOIN ({VALID_BOOK_CHANGES}) AS change ON line.book_id = change.book_id AND order_time >= row_time
    WHERE order_id IS NOT NULL AND line.book_id IS NOT NULL
"""

EXACT_BUYERS = f"""
    SELECT period, count(*) AS order_rows, count(DISTINCT customer_id) AS buyers
    FROM (SELECT customer_id, unnest([strftime(order_time, '%Y-%m-%d'), strftime(order_time, '%Y-%m'), 'all']) AS period
          FROM ({VALID_ORDERS}) WHERE customer_id IS NOT NULL)
    GROUP BY period
"""

SORTED_TOTALS_PER_MONTH = f"""
    SELECT strftime(order_time, '%Y-%m') AS order_month, list(total ORDER BY total) AS totals
    FROM ({VALID_ORDERS}) WHERE total IS NOT NULL GROUP BY ALL
"""

TOP_COPURCHASED_BOOKS = f"""
    WITH {_COPURCHASE_CTES}
    SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY together DESC, other_book_id)::INT AS place,
           other_book_id, together, together / own_baskets AS confidence
    FROM pairs JOIN (SELECT book_id, count(*) AS own_baskets FROM baskets GROUP BY ALL) USING (book_id)
    QUALIFY place <= 5
"""

_PAGE_RANK_STEPS = ", ".join(f"""
    scores_{step} AS MATERIALIZED (
        SELECT other_book_id AS book_id,
               0.15::DOUBLE / (SELECT count(*) FROM books) + 0.85::DOUBLE * sum(score * together / strength) AS score
        FROM pairs JOIN books USING (book_id) JOIN scores_{step - 1} USING (book_id) GROUP BY other_book_id)
    """ for step in range(1, 21))

COPURCHASE_SCORES = f"""
    WITH {_COPURCHASE_CTES},
    books AS MATERIALIZED (SELECT book_id, count(*) AS neighbours, sum(together) AS strength FROM pairs GROUP BY ALL),
    scores_0 AS (SELECT book_id, 1 / count(*) OVER () AS score FROM books),
    {_PAGE_RANK_STEPS}
    SELECT book_id, neighbours, score FROM books JOIN scores_20 USING (book_id)
"""

PURCHASES = """
    SELECT DISTINCT customer_id, book_id, batch_no > 8 AS is_later
    FROM (SELECT *, unnest(books).book_id AS book_id FROM order_feed)
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND book_id IS NOT NULL
"""

CUSTOMER_RFM = f"""
    SELECT customer_id, (DATE '2024-06-29' - max(order_time)::DATE)::INT AS idle_days, count(*) AS order_rows,
           sum(total) AS revenue
    FROM ({VALID_ORDERS})
    WHERE customer_id IS NOT NULL AND total > 0 AND order_time::DATE BETWEEN '2024-01-01' AND '2024-06-28'
    GROUP BY customer_id
"""

DEMAND_FORECAST = f"""
    WITH sales AS (
        SELECT category, order_time::DATE - DATE '2024-01-01' AS day_no, quantity FROM ({_SOLD_LINES})
        WHERE day_no BETWEEN 0 AND 179),
    daily AS (
        SELECT category, day_no, sum(quantity) AS sold
        FROM (FROM sales UNION ALL SELECT category, unnest(range(180)), 0 FROM (SELECT DISTINCT category FROM sales))
        GROUP BY ALL),
    weekdays AS (
        SELECT category, day_no % 7 AS weekday, avg(sold) AS mean_sold, avg(day_no) AS mean_day,
               regr_sxy(sold, day_no) AS covariation, regr_sxx(sold, day_no) AS variation
        FROM daily GROUP BY ALL),
    fits AS (
        SELECT *, sum(covariation) OVER series / sum(variation) OVER series AS slope
        FROM weekdays WINDOW series AS (PARTITION BY category))
    SELECT category, DATE '2024-01-01' + day_no::INT AS forecast_date, mean_sold + slope * (day_no - mean_day) AS copies
    FROM fits JOIN range(180, 194) AS ahead(day_no) ON day_no % 7 = weekday
"""
