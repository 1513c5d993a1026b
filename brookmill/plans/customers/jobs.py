"""Customer profile jobs. A customer may have multiple rows, and profiles may contain invalid JSON."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.functions.json_text import with_json_fields
from brookmill.operators.components import connected_components
from brookmill.operators.deliveries import iter_deliveries
from brookmill.operators.merge import Merge, merge_into
from brookmill.operators.picking import greatest_per_key
from brookmill.plans.datasets import CUSTOMER_COLUMNS, BATCH_NO_COLUMN
from brookmill.schemas import conform_to_schema
from brookmill.session import run_concurrently
from brookmill.skew import lookup_join
from brookmill.sources.files import FileFormat, read_files
from brookmill.tables import KeyedTable, Table, Warehouse

PROFILE_FILE_FORMAT = FileFormat("json", expected=CUSTOMER_COLUMNS)

PROFILE_FIELDS = {
    "first_name": "first_name",
    "last_name": "last_name",
    "street": "address.street",
    "city": "address.city",
    "country": "address.country",
}

# Compare as structs so that a null timestamp sorts before any non-null one.
UPSERT_IF_NEWER = Merge(
    keys=["customer_id"],
    only_if="struct(source.updated) > struct(target.updated)",
    newest_by=["updated", "email", "profile"],
)


def lookup_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "customers",
        "Every customer profile in the landing folder, recomputed at each refresh",
    )


def refresh_lookup(warehouse: Warehouse, source_dir: str) -> Table:
    """Overwrite the lookup table from the JSON files in `source_dir`."""
    table = lookup_table(warehouse)
    table.replace(
        conform_to_schema(
            read_files(warehouse.spark, source_dir, PROFILE_FILE_FORMAT),
            CUSTOMER_COLUMNS,
            keep_others=True,
        )
    )
    return table


def customer_details(profiles: DataFrame) -> DataFrame:
    """Extract the name and country fields used to enrich orders."""
    fields = {
        "f_name": "first_name",
        "l_name": "last_name",
        "country": "address.country",
    }
    return with_json_fields(profiles, "profile", fields).select("customer_id", *fields)


def details_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "customer_details", "The names and country in every customer profile"
    )


def refresh_details(warehouse: Warehouse, profiles: DataFrame) -> Table:
    """Materialize `customer_details` so profiles are parsed once per refresh rather than in every incremental batch."""
    table = details_table(warehouse)
    table.replace(customer_details(profiles))
    return table


def merge_profile_batches(warehouse: Warehouse, profiles: DataFrame) -> KeyedTable:
    """Upsert profiles batch by batch, keeping one row per customer and updating it only from newer records.

    Rows with a null customer ID are written to `customers_quarantine`.
    """
    table = warehouse.keyed_table(
        "customers_current", UPSERT_IF_NEWER.keys, "The newest profile of each customer"
    )
    quarantine = warehouse.table(
        "customers_quarantine", "Profiles without a customer id"
    )

    def merge_batches() -> None:
        table.create(profiles.schema)
        for _, batch in iter_deliveries(
            profiles.filter(UPSERT_IF_NEWER.has_key), BATCH_NO_COLUMN
        ):
            merge_into(table, batch, UPSERT_IF_NEWER)

    run_concurrently(
        warehouse.spark,
        merge_batches,
        lambda: quarantine.append(profiles.filter(f"NOT {UPSERT_IF_NEWER.has_key}")),
    )
    return table


def flatten_profiles(profiles: DataFrame) -> DataFrame:
    """Flatten the profile JSON into columns and add a `profile_state` of `ok`, `missing` or `invalid`."""
    return with_json_fields(
        profiles, "profile", PROFILE_FIELDS, readable="readable"
    ).selectExpr(
        "customer_id",
        *PROFILE_FIELDS,
        "IF(readable, 'ok', IF(profile IS NULL, 'missing', 'invalid')) AS profile_state",
    )


def get_latest_countries(profiles: DataFrame) -> DataFrame:
    """Return `customer_id` and `country` from each customer's latest profile."""
    keyed_profiles = profiles.select("customer_id", "updated", "profile").filter(
        "customer_id IS NOT NULL"
    )
    latest_profiles = greatest_per_key(
        keyed_profiles, ["customer_id"], ["updated", "profile"]
    )
    return with_json_fields(
        latest_profiles, "profile", {"country": PROFILE_FIELDS["country"]}
    ).select("customer_id", "country")


def build_identity_groups(profiles: DataFrame) -> DataFrame:
    """Group accounts linked directly or transitively by email, returning `group_id` and `group_size` per account.

    Each account links only to the lowest account ID with the same email, so a common address adds one edge per row.
    """
    accounts = profiles.filter("customer_id IS NOT NULL")
    normalized_email_expr = f"translate(trim(email), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS address"
    emails = accounts.selectExpr("customer_id", normalized_email_expr).filter(
        r"address RLIKE '\\A[^@]+@[^@]+\\z'"
    )
    shared_emails = (
        emails.groupBy("address")
        .agg(
            F.expr("min(customer_id) AS first_account"),
            F.expr("max(customer_id) AS last_account"),
        )
        .filter("first_account < last_account")
    )
    edges = lookup_join(emails, shared_emails, ["address"], "inner").select(
        "customer_id", "first_account"
    )
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    return (
        accounts.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "nvl(component, customer_id) AS group_id",
            "nvl(size, 1) AS group_size",
        )
    )
