"""DuckDB reference SQL for the employee queries."""

ALL_EMPLOYEES = "SELECT id, name, salary FROM employees"

NAME_LENGTHS = """
    SELECT name, length(name)::INT AS name_length
    FROM (SELECT name FROM employees UNION ALL SELECT name FROM user_changes)
"""
