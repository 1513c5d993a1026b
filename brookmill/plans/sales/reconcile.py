"""Reconcile the overlapping and sometimes conflicting CSV and JSON feeds into one record per sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.plans.sales.jobs import SALE_COLUMNS
from brookmill.schemas import conform_to_schema
from brookmill.session import run_concurrently
from brookmill.sources.csv_files import CsvFormat
from brookmill.sources.load_once import FileLoader
from brookmill.streaming.ingest import ingest_json_lines
from brookmill.tables import Table, Warehouse

_COMPARED_COLUMNS = ("book_id", "customer_id", "quantity")
# Listed in tie-breaking order for equally complete records.
_VALUE_COLUMNS = ("sale_date", *_COMPARED_COLUMNS)


def reconcile_feeds(warehouse: Warehouse, csv_dir: str, json_dir: str) -> Table:
    """Load new files from both feeds and rebuild `sales_reconciled`. Records without an id go to `sales_keyless`."""
    spark = warehouse.spark
    feeds = {
        name: warehouse.table(f"sales_{name}_reports").create(SALE_COLUMNS)
        for name in ("csv", "json")
    }
    run_concurrently(
        spark,
        lambda: FileLoader(feeds["csv"]).load(csv_dir, CsvFormat(), add_columns=True),
        lambda: ingest_json_lines(
            json_dir, SALE_COLUMNS, feeds["json"]
        ).awaitTermination(),
    )
    records = DataFrame.union(
        *(
            conform_to_schema(table.read(), SALE_COLUMNS).withColumn(
                "feed", F.lit(name)
            )
            for name, table in feeds.items()
        )
    )
    sales = warehouse.table(
        "sales_reconciled", "One record per sale, with how often each feed reported it"
    )
    null_key_table = warehouse.table("sales_keyless", "Reports without a sale id")
    run_concurrently(
        spark,
        lambda: sales.replace(deduplicate_sales(records.filter("sale_id IS NOT NULL"))),
        lambda: null_key_table.replace(records.filter("sale_id IS NULL")),
    )
    return sales


def deduplicate_sales(records: DataFrame) -> DataFrame:
    """Return the most complete record for each sale, with record counts per `feed` and a `conflict` flag.

    Ties go to the record with the smallest values. Nulls and differing timestamps do not count as conflicts.
    """
    null_count = " + ".join(f"int({name} IS NULL)" for name in _VALUE_COLUMNS)
    sort_keys = ", ".join(f"{name} IS NULL, {name}" for name in _VALUE_COLUMNS)
    conflict = " OR ".join(
        f"NOT min({name}) <=> max({name})" for name in _COMPARED_COLUMNS
    )
    metrics = {
        "csv_reports": "count_if(feed = 'csv')",
        "json_reports": "count_if(feed = 'json')",
        "conflict": conflict,
    }
    return (
        records.groupBy("sale_id")
        .agg(
            F.expr(f"min(struct({null_count}, {sort_keys})) best"),
            *(F.expr(f"{sql} {name}") for name, sql in metrics.items()),
        )
        .select(
            "sale_id",
            *(f"best.{name}" for name in _COMPARED_COLUMNS),
            "best.sale_date",
            *metrics,
        )
    )
