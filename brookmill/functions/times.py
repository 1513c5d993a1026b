"""Epoch conversion and UTC date and time helpers. Each function takes a column name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brookmill.sqltext import literal, quote

# 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC, in epoch seconds.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def _valid_epoch_sql(column: str) -> str:
    return f"IF({quote(column)} BETWEEN {MIN_EPOCH_SECONDS} AND {MAX_EPOCH_SECONDS}, {quote(column)}, NULL)"


def _units_since_epoch(column: str, unit_seconds: int) -> str:
    return f"floor(unix_seconds({quote(column)}) / {unit_seconds})"


def _utc_date_sql(column: str) -> str:
    return f"date_from_unix_date(CAST({_units_since_epoch(column, SECONDS_PER_DAY)} AS INT))"


def epoch_to_timestamp(column: str) -> Column:
    """Convert epoch seconds to a timestamp, or null outside years 1 to 9999 (e.g. values sent in milliseconds)."""
    return F.expr(f"timestamp_seconds({_valid_epoch_sql(column)})")


def format_epoch(column: str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format epoch seconds in the session time zone, returning null outside years 1 to 9999."""
    return F.expr(f"from_unixtime({_valid_epoch_sql(column)}, {literal(pattern)})")


def utc_hour(column: str) -> Column:
    """Truncate a timestamp to its UTC hour, regardless of the session time zone."""
    return F.expr(
        f"timestamp_seconds({_units_since_epoch(column, SECONDS_PER_HOUR)} * {SECONDS_PER_HOUR})"
    )


def utc_date(column: str) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    return F.expr(_utc_date_sql(column))


def utc_month(column: str) -> Column:
    """Return a timestamp's UTC month as a string such as `2024-03`."""
    return F.expr(f"substr(CAST({_utc_date_sql(column)} AS STRING), 1, 7)")
