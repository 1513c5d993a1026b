"""DuckDB SQL equivalents of the sales queries."""

PARSED_JSON_LINES = r"""
    SELECT *, CASE WHEN json_valid(line) THEN if(json_type(line) = 'OBJECT', line, NULL) END AS object
    FROM sales_json WHERE regexp_matches(line, '\S')
"""

FIELD_TYPES = f"""
    SELECT batch_no, field.key AS field_name,
           CASE WHEN field.type IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN field.type = 'DOUBLE' THEN 'decimal'
                WHEN field.type = 'VARCHAR' THEN 'string' ELSE lower(field.type) END AS kind,
           count(*) AS line_count
    FROM ({PARSED_JSON_LINES}), json_each(object) AS field GROUP BY ALL
"""

DUPLICATE_FILES = " UNION ALL ".join(f"""
    SELECT file_name, batch_no, first(file_name) OVER (PARTITION BY lines ORDER BY batch_no, file_name) AS original,
           len(lines) AS line_count
    FROM (SELECT file_name, batch_no, list(line ORDER BY line_no) AS lines FROM {table} GROUP BY ALL)
    QUALIFY file_name <> original
    """ for table in ("sales_csv", "sales_json"))
