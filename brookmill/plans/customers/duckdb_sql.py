"""DuckDB reference SQL for the customer queries."""

PARSED_PROFILES = """
    SELECT *, CASE WHEN json_valid(profile) THEN if(json_type(profile) = 'OBJECT', profile, NULL) END AS object
    FROM customer_profiles
"""

FLAT_PROFILES = f"""
    SELECT customer_id, object ->> '$.first_name' AS first_name, object ->> '$.last_name' AS last_name,
           object ->> '$.address.street' AS street, object ->> '$.address.city' AS city,
           object ->> '$.address.country' AS country,
           CASE WHEN profile IS NULL THEN 'missing' WHEN object IS NULL THEN 'invalid' ELSE 'ok' END AS profile_state
    FROM ({PARSED_PROFILES})
"""


def latest_countries_sql(condition: str = "true") -> str:
    return f"""
        SELECT customer_id, object ->> '$.address.country' AS country FROM ({PARSED_PROFILES}) WHERE {condition}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY customer_id ORDER BY updated DESC NULLS LAST, profile DESC NULLS LAST)
    """


EMAIL_URLS = """
    SELECT customer_id, email, 'https://links.example/' || string_split(email, '@')[2] AS url FROM customer_profiles
"""

LATEST_PROFILES = """
    FROM customer_profiles WHERE customer_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id
        ORDER BY updated DESC NULLS LAST, batch_no, email DESC NULLS LAST, profile DESC NULLS LAST)
"""

IDENTITY_GROUPS = """
    WITH RECURSIVE addresses AS (
        SELECT DISTINCT customer_id,
               translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
        FROM customer_profiles WHERE customer_id IS NOT NULL),
    links AS (
        SELECT a.customer_id AS account, b.customer_id AS partner
        FROM addresses AS a JOIN addresses AS b USING (address) WHERE regexp_full_match(address, '[^@]+@[^@]+')),
    reach(customer_id, account) AS (
        SELECT customer_id, customer_id FROM addresses
        UNION
        SELECT customer_id, partner FROM reach JOIN links USING (account))
    SELECT customer_id, min(account) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
"""
