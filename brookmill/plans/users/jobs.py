"""SCD Type 1 and Type 2 target tables for the user change feed."""

from __future__ import annotations

from brookmill.operators.cdc import ChangeFeed
from brookmill.plans.datasets import BATCH_NO_COLUMN
from brookmill.streaming.changes import CurrentRows, RowHistory
from brookmill.tables import Warehouse

USER_FEED = ChangeFeed(
    keys=["user_id"],
    sequence=["sequence_num"],
    delete_when="operation = 'DELETE'",
    truncate_when="operation = 'TRUNCATE'",
    exclude=["operation", "sequence_num", BATCH_NO_COLUMN],
)


def current_table(warehouse: Warehouse) -> CurrentRows:
    return CurrentRows(warehouse, "users", USER_FEED, "The latest row of every user")


def history_table(warehouse: Warehouse) -> RowHistory:
    return RowHistory(
        warehouse,
        "users_history",
        USER_FEED,
        "Every version of every user, with its validity",
    )
