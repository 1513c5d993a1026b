"""Helpers for quoting SQL identifiers and escaping string literals."""

from __future__ import annotations

from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote `name` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    return [quote(name) for name in names]


def join_quoted_names(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted identifiers."""
    return ", ".join(quote_all(names))


def null_safe_equals_sql(
    columns: Iterable[str], left_alias: str, right_alias: str
) -> str:
    """Build a null-safe equality condition on `columns` between two aliased tables."""
    return " AND ".join(
        f"{left_alias}.{column} <=> {right_alias}.{column}"
        for column in quote_all(columns)
    )


def literal(text: str) -> str:
    """Return `text` as a SQL string literal, escaped to prevent variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    return f"'{escaped}'"
