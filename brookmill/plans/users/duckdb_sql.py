"""DuckDB SQL equivalents of the user queries."""

_VALID_CHANGES = """
    SELECT *, operation IS NOT DISTINCT FROM 'DELETE' AS deleted FROM user_changes
    WHERE user_id IS NOT NULL AND sequence_num IS NOT NULL AND operation IS DISTINCT FROM 'TRUNCATE'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, sequence_num ORDER BY deleted DESC, name DESC NULLS LAST, city DESC NULLS LAST)
"""

LATEST_USERS = f"""
    SELECT user_id, name, city FROM ({_VALID_CHANGES}) AS change
    WHERE NOT EXISTS (
        FROM user_changes AS wipe WHERE wipe.operation = 'TRUNCATE' AND wipe.sequence_num >= change.sequence_num)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sequence_num DESC) = 1 AND NOT deleted
"""

USER_VERSIONS = f"""
    SELECT user_id, name, city, sequence_num AS __start_at,
           lead(sequence_num) OVER (PARTITION BY user_id ORDER BY sequence_num) AS __end_at
    FROM ({_VALID_CHANGES}) QUALIFY NOT deleted
"""
