"""DuckDB reference SQL for the array queries."""

VALUES_PLUS_ONE = "SELECT row_key, vals, [number::BIGINT + 1 FOR number IN vals] AS vals_plus_one FROM nested_data"

VALUES_PLUS_INDEX_AND_KEY = """
    SELECT row_key,
           list_transform(vals, lambda number, ordinal: number::BIGINT + ordinal - 1) AS plus_index,
           [[try_cast(number::HUGEINT + row_key AS BIGINT) FOR number IN numbers] FOR numbers IN nested_vals]
               AS plus_key
    FROM nested_data
"""
