"""Incremental ETL on PySpark: idempotent file loads, CDC, upserts, data quality checks and table maintenance."""

from brookmill.session import build_session
from brookmill.tables import Warehouse

__all__ = ["Warehouse", "build_session"]
__version__ = "0.2.0"
