"""Replay repaired lines from the quarantine into the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from brookmill.operators.picking import least_per_key
from brookmill.plans.datasets import BATCH_NO_COLUMN
from brookmill.plans.sales.jobs import SALE_COLUMNS, quarantine_table, sales_table
from brookmill.schemas import conform_to_schema
from brookmill.session import materialize_with_count
from brookmill.skew import lookup_join
from brookmill.sources.files import SOURCE_FILE_COLUMN, file_name
from brookmill.sources.json_records import parse_lines
from brookmill.tables import Table, Warehouse

_RESOLUTION_COLUMNS = "fixed_line STRING, repair_batch INT, replay_no INT"
_LAST_REPLAY_KEY = "last_replay"
_LINE_JOIN_KEYS = ["file_name", "line"]


def replay_repairs(warehouse: Warehouse, repairs: DataFrame) -> None:
    """Resolve open quarantined lines that have a valid `fixed_line` in `repairs` and append them to the sales table.

    Repairs are matched on exact `file_name` and `line`. If several match, the earliest batch is used, then the
    lexicographically smallest text. Lines are first tagged with the replay number in the quarantine, and the sales
    table records the last number applied. Rerunning a completed or interrupted replay never loses or duplicates rows.
    """
    sales = sales_table(warehouse)
    quarantine = quarantine_table(warehouse)
    with quarantine.writing():
        quarantine.accept(_RESOLUTION_COLUMNS)
        _mark_resolved(quarantine, repairs)
        quarantined = quarantine.read()
        latest_replay_no = quarantine.mark(_LAST_REPLAY_KEY, 0)
    with sales.writing():
        if (applied_replay_no := sales.mark(_LAST_REPLAY_KEY, 0)) < latest_replay_no:
            pending = quarantined.filter(f"replay_no > {applied_replay_no}")
            repaired_sales = parse_lines(
                pending,
                "fixed_line",
                SALE_COLUMNS,
                keep=[SOURCE_FILE_COLUMN, "repair_batch"],
            )
            sales.append(
                repaired_sales,
                add_columns=True,
                marks={_LAST_REPLAY_KEY: latest_replay_no},
            )


def get_line_statuses(warehouse: Warehouse) -> DataFrame:
    """Return every ingested line with its source file, its values and a `status` of `sound`, `resolved` or `open`."""
    schema = f"{SOURCE_FILE_COLUMN} STRING, repair_batch INT, {SALE_COLUMNS}"
    loaded, quarantined = (
        conform_to_schema(get_table(warehouse).read(), schema)
        for get_table in (sales_table, quarantine_table)
    )
    statuses = loaded.selectExpr(
        "IF(repair_batch IS NULL, 'sound', 'resolved') AS status", "*"
    ).union(quarantined.filter("repair_batch IS NULL").selectExpr("'open'", "*"))
    return statuses.select(file_name().alias("file_name"), "*").drop(SOURCE_FILE_COLUMN)


def _mark_resolved(quarantine: Table, repairs: DataFrame) -> None:
    lines = quarantine.read().withColumn("file_name", file_name())
    matched = repairs.join(
        lines.filter("replay_no IS NULL").select(_LINE_JOIN_KEYS).distinct(),
        _LINE_JOIN_KEYS,
        "left_semi",
    )
    columns = [*_LINE_JOIN_KEYS, BATCH_NO_COLUMN, "fixed_line"]
    valid_repairs = parse_lines(
        matched, "fixed_line", SALE_COLUMNS, keep=columns, problem="problem"
    ).filter("problem IS NULL")
    replay_no = quarantine.mark(_LAST_REPLAY_KEY, 0) + 1
    fixes, fix_count = materialize_with_count(
        least_per_key(
            valid_repairs.select(columns),
            _LINE_JOIN_KEYS,
            [BATCH_NO_COLUMN, "fixed_line"],
        ).selectExpr(
            *_LINE_JOIN_KEYS,
            f"struct(fixed_line, {BATCH_NO_COLUMN} AS repair_batch, {replay_no} AS replay_no) AS fix",
        )
    )
    if fix_count:
        resolution = "IF(replay_no IS NULL, fix, struct(fixed_line, repair_batch, replay_no)) AS resolution"
        joined = lookup_join(lines, fixes, _LINE_JOIN_KEYS).selectExpr(
            SOURCE_FILE_COLUMN, "line", "problem", resolution
        )
        updated_lines = joined.select("*", "resolution.*").drop("resolution")
        quarantine.replace(
            updated_lines,
            operation="RESOLVE",
            marks={_LAST_REPLAY_KEY: replay_no},
            counts=dict,
        )
