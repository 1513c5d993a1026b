"""DuckDB reference SQL for the IoT queries."""

from collections.abc import Sequence

DEVICE_FIELDS = ("device_id", "device_name", "humidity", "reading_ms", "reading_value")

ALL_DEVICES = "SELECT * FROM iot_devices"


def latest_reports_sql(condition: str = "true") -> str:
    return f"""
        SELECT * EXCLUDE (batch_no) FROM iot_updates WHERE {condition}
        QUALIFY device_id IS NULL OR 1 = row_number() OVER (
            PARTITION BY device_id
            ORDER BY reading_ms DESC NULLS LAST, device_name DESC NULLS LAST, humidity DESC NULLS LAST,
                     reading_value DESC NULLS LAST)
    """


def merged_devices_sql(
    devices: str,
    reports: str,
    updated: Sequence[str] = DEVICE_FIELDS,
    inserted: Sequence[str] = DEVICE_FIELDS,
) -> str:
    columns = ", ".join(
        f"""CASE WHEN old.stored IS NULL THEN {f"report.{name}" if name in inserted else "NULL"}
                 WHEN report.device_id IS NOT NULL AND old.device_name IS NOT NULL
                 THEN {"report" if name in updated else "old"}.{name}
                 ELSE old.{name} END AS {name}"""
        for name in DEVICE_FIELDS
    )
    return f"""
        SELECT {columns} FROM (SELECT *, true AS stored FROM {devices}) AS old
        FULL JOIN ({reports}) AS report ON old.device_id = report.device_id
    """


MERGE_KEEPING_READINGS = merged_devices_sql(
    "iot_devices", latest_reports_sql(), updated=["device_name", "humidity"]
)

MERGE_INSERTING_READINGS = merged_devices_sql(
    "iot_devices",
    latest_reports_sql(),
    inserted=["device_id", "reading_ms", "reading_value"],
)

DEVICES_AFTER_TWO_MERGES = merged_devices_sql(
    f"({merged_devices_sql('iot_devices', latest_reports_sql('batch_no <= 5 AND device_id IS NOT NULL'))})",
    latest_reports_sql("batch_no > 5 AND device_id IS NOT NULL"),
)

DUPLICATE_SOURCE_DEVICES = """
    FROM (SELECT device_id, count(*) AS source_rows FROM iot_updates GROUP BY ALL HAVING source_rows > 1)
    JOIN (SELECT device_id, count(device_name) AS target_rows FROM iot_devices GROUP BY ALL HAVING target_rows > 0)
    USING (device_id)
"""

WRITE_COUNTS = """
    WITH figures AS (
        SELECT (SELECT count(*) FROM iot_devices) AS devices,
               (SELECT count(DISTINCT device_id) FROM iot_updates ANTI JOIN iot_devices USING (device_id)) AS added,
               (SELECT count(device_name) FROM iot_devices SEMI JOIN iot_updates USING (device_id)) AS changed)
    SELECT unnest([0, 1, 2]) AS version, unnest(['CREATE', 'MERGE', 'OPTIMIZE']) AS operation,
           unnest([devices, added, 0]) AS rows_inserted, unnest([0, changed, 0]) AS rows_updated,
           unnest([devices, devices + added, devices + added]) AS table_rows
    FROM figures
"""
