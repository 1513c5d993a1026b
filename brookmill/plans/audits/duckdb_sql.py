"""DuckDB reference SQL for the audit queries."""

from brookmill.plans.books.duckdb_sql import CURRENT_BOOKS

KEY_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count, count(DISTINCT record) AS distinct_rows
    FROM (SELECT * EXCLUDE (batch_no) FROM {table}) AS record
    GROUP BY {key} HAVING row_count > 1 OR {key} IS NULL
    """
    for table, key in [
        ("customer_profiles", "customer_id"),
        ("book_catalog", "book_id"),
        ("order_feed", "order_id"),
    ]
)

FEED_PROBLEMS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS feed,
           unnest(['null_key', 'null_sequence', 'unknown_operation', 'repeat', 'conflict']) AS problem,
           unnest([count(*) FILTER ({key} IS NULL AND {operation} IS DISTINCT FROM 'TRUNCATE'),
                   count(*) - count({sequence}),
                   count(*) - count(*) FILTER ({operation} IN ('INSERT', 'UPDATE', 'DELETE', 'TRUNCATE')),
                   count(*) - count(DISTINCT whole),
                   count(*) FILTER ({key} IS NOT NULL AND {sequence} IS NOT NULL AND variants > 1)]) AS row_count
    FROM (SELECT *, record AS whole, count(DISTINCT record) OVER (PARTITION BY {key}, {sequence}) AS variants
          FROM (SELECT * EXCLUDE (batch_no) FROM {table}) AS record)
    """
    for table, key, operation, sequence in [
        ("book_changes", "book_id", "row_status", "row_time"),
        ("user_changes", "user_id", "operation", "sequence_num"),
    ]
)

ORPHANS = f"""
    SELECT 'unknown_customer' AS problem, customer_id AS missing_id, count(*) AS uses, min(batch_no) AS first_batch
    FROM order_feed ANTI JOIN customer_profiles USING (customer_id)
    WHERE customer_id IS NOT NULL GROUP BY customer_id
    UNION ALL
    SELECT if(book_id IN (SELECT book_id FROM book_changes WHERE row_time IS NOT NULL), 'deleted_book', 'unknown_book'),
           book_id, count(*), min(batch_no)
    FROM (SELECT unnest(books).book_id AS book_id, batch_no FROM order_feed) ANTI JOIN ({CURRENT_BOOKS}) USING (book_id)
    WHERE book_id IS NOT NULL GROUP BY book_id
"""

ROWS_PER_KEY = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS feed, {key} AS key_value, sum(count(*)) OVER ()::BIGINT AS feed_rows, count(*) AS key_rows
    FROM {table} WHERE {key} IS NOT NULL GROUP BY {key}
    """
    for table, key in [
        ("order_feed", "customer_id"),
        ("book_changes", "book_id"),
        ("user_changes", "user_id"),
        ("iot_updates", "device_id"),
    ]
)
