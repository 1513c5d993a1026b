"""Sales file ingestion. The CSV loader and any of the JSON streams can write to the same table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brookmill.plans.datasets import BATCH_NO_COLUMN
from brookmill.skew import lookup_join
from brookmill.sources.csv_files import CsvFormat
from brookmill.sources.files import SOURCE_FILE_COLUMN, TEXT_LINES, file_name
from brookmill.sources.json_lines import JsonLines
from brookmill.sources.load_once import FileLoader, LoadResult
from brookmill.streaming import ingest
from brookmill.tables import Table, Warehouse

SALE_COLUMNS = "sale_id BIGINT, book_id BIGINT, customer_id BIGINT, quantity INT, sale_date TIMESTAMP"


def sales_table(warehouse: Warehouse) -> Table:
    """Return the sales table, creating it with the declared schema if it does not exist."""
    table = warehouse.table("sales", "Till sales, each with the file it came from")
    return table.create(f"{SALE_COLUMNS}, {SOURCE_FILE_COLUMN} STRING")


def quarantine_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "sales_quarantine",
        "Sales lines that are malformed or ill-typed, kept for repair",
    )


def load_csv(loader: FileLoader, source_dir: str, load_no: int = 1) -> LoadResult:
    """Load each new CSV file using its own header, adding new columns to the table schema."""
    return loader.load(source_dir, CsvFormat(), add_columns=True, load_no=load_no)


def stream_json(
    warehouse: Warehouse, source_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append new JSON lines using the declared schema, ignoring other fields."""
    return ingest.ingest_json_lines(
        source_dir, SALE_COLUMNS, sales_table(warehouse), interval
    )


def stream_evolving_json(
    warehouse: Warehouse, source_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append new JSON lines, adding new fields as variant columns. Use `read_fields` to read them as typed columns."""
    return ingest.ingest_files(
        source_dir,
        JsonLines("variant", declared=SALE_COLUMNS),
        sales_table(warehouse),
        interval,
    )


def stream_json_with_quarantine(
    warehouse: Warehouse, source_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append valid JSON lines and quarantine the rest instead of setting their invalid values to null."""
    tables = sales_table(warehouse), quarantine_table(warehouse)
    return ingest.ingest_json_lines_with_quarantine(
        source_dir, SALE_COLUMNS, *tables, interval
    )


def read_quarantine(warehouse: Warehouse) -> DataFrame:
    """Return each quarantined line with its source file name and rejection reason."""
    return (
        quarantine_table(warehouse)
        .read()
        .select(file_name().alias("file_name"), "line", "problem")
    )


def archive_table(warehouse: Warehouse) -> Table:
    table = warehouse.table(
        "sales_archive", "Every line of every landed sales file, unparsed"
    )
    return table.create(f"value STRING, {SOURCE_FILE_COLUMN} STRING")


def archive_lines(warehouse: Warehouse, source_dir: str) -> LoadResult:
    """Archive the raw lines of each new file, regardless of format, so that any load can be audited or replayed.

    A leading byte order mark identifies the file's encoding and is not part of the first line.
    """
    return FileLoader(archive_table(warehouse)).load(source_dir, TEXT_LINES)


def read_archive(warehouse: Warehouse) -> DataFrame:
    """Return each archived line with its source file name."""
    return (
        archive_table(warehouse)
        .read()
        .select(file_name(), "value")
        .toDF("file_name", "line")
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return files whose lines are identical to those of an earlier `original`, with their `line_count`.

    Loaders track files by path, so they ingest these duplicates again. Files are compared by a 128-bit fingerprint
    aggregated from per-line hashes, which avoids collecting a whole file on one node.
    """
    fingerprint = "struct(bit_xor(xxhash64(1, line_no, line)), bit_xor(xxhash64(2, line_no, line))) AS fingerprint"
    files = lines.groupBy("file_name", BATCH_NO_COLUMN).agg(
        F.expr(fingerprint), F.expr("count(1) AS line_count")
    )
    originals = files.groupBy("fingerprint").agg(
        F.expr(f"min(struct({BATCH_NO_COLUMN}, file_name)).file_name AS original")
    )
    matched = lookup_join(files, originals, ["fingerprint"], "inner")
    return matched.filter("file_name <> original").select(
        "file_name", BATCH_NO_COLUMN, "original", "line_count"
    )
