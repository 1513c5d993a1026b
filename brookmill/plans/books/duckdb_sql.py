"""DuckDB reference SQL for the book queries."""

_IS_DELETE = "row_status IS NOT DISTINCT FROM 'DELETE'"

CATALOG = "SELECT * EXCLUDE (batch_no) FROM book_catalog"

VALID_BOOK_CHANGES = f"""
    SELECT *, {_IS_DELETE} AS deleted FROM book_changes
    WHERE book_id IS NOT NULL AND row_time IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY book_id, row_time
        ORDER BY deleted DESC, title DESC NULLS LAST, author DESC NULLS LAST, category DESC NULLS LAST,
                 price DESC NULLS LAST)
"""

CURRENT_BOOKS = f"""
    SELECT book_id, title, author, category, price FROM ({VALID_BOOK_CHANGES})
    QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY row_time DESC) = 1 AND NOT deleted
"""


def current_books_up_to(batch_no: int) -> str:
    return CURRENT_BOOKS.replace(
        "FROM book_changes", f"FROM (FROM book_changes WHERE batch_no <= {batch_no})"
    )


CURRENT_BOOKS_PER_AUTHOR = (
    f"SELECT author, count(*) AS books_count FROM ({CURRENT_BOOKS}) GROUP BY author"
)

NET_BOOK_CHANGES = f"""
    WITH earlier AS ({current_books_up_to(5)}), later AS ({CURRENT_BOOKS})
    SELECT book_id, if(book_id IN (SELECT book_id FROM earlier), 'UPDATE', 'INSERT') AS change_type,
           title, author, category, price
    FROM (FROM later EXCEPT FROM earlier)
    UNION ALL
    SELECT book_id, 'DELETE', title, author, category, price FROM earlier ANTI JOIN later USING (book_id)
"""

PRICE_PERIODS = f"""
    WITH turning_points AS (
        FROM ({VALID_BOOK_CHANGES})
        WINDOW timeline AS (PARTITION BY book_id ORDER BY row_time)
        QUALIFY deleted OR lag(deleted, 1, true) OVER timeline OR price IS DISTINCT FROM lag(price) OVER timeline)
    SELECT book_id, price, row_time AS valid_from,
           lead(row_time) OVER (PARTITION BY book_id ORDER BY row_time) AS valid_to
    FROM turning_points QUALIFY NOT deleted
"""

ARRIVALS_PER_DELIVERY = f"""
    WITH marks AS (
        SELECT here.book_id, here.batch_no, max(earlier.row_time) AS mark,
               max(earlier.row_time) FILTER ({_IS_DELETE}) AS delete_mark
        FROM (SELECT DISTINCT book_id, batch_no FROM book_changes) AS here
        JOIN book_changes AS earlier ON earlier.book_id = here.book_id AND earlier.batch_no < here.batch_no
        GROUP BY ALL),
    outcomes AS (
        SELECT batch_no, CASE
            WHEN book_id IS NULL OR row_time IS NULL THEN 1 WHEN mark IS NULL THEN 2 WHEN row_time > mark THEN 3
            WHEN row_time = mark THEN 4 WHEN delete_mark = mark THEN 5 ELSE 6 END AS outcome
        FROM book_changes LEFT JOIN marks USING (book_id, batch_no))
    SELECT batch_no, count(*) FILTER (outcome = 1) AS unusable, count(*) FILTER (outcome = 2) AS first_seen,
           count(*) FILTER (outcome = 3) AS newer, count(*) FILTER (outcome = 4) AS same_time,
           count(*) FILTER (outcome = 5) AS stale_after_delete, count(*) FILTER (outcome = 6) AS stale
    FROM outcomes GROUP BY batch_no
"""

AUTHOR_AT_EACH_POSITION = """
    SELECT row_number() OVER (ORDER BY author NULLS FIRST) AS sort_position, author FROM book_catalog
"""
