"""Upserts: update matched target rows and insert unmatched source rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from brookmill.operators.picking import greatest_per_key
from brookmill.schemas import type_to_sql
from brookmill.skew import find_hot_keys, lookup_join
from brookmill.sqltext import quote, quote_all
from brookmill.tables import KeyedTable, Table, Version
from brookmill.tables.base import CommitMetadata

ACTION_COLUMN = "__action"

Assignments = Sequence[str] | Mapping[str, str] | None


@dataclass(frozen=True)
class Merge:
    """Configuration for an upsert. Conditions and values are SQL over `target.<column>` and `source.<column>`.

    Null keys never match. A matched row that fails a condition is left unchanged, and its source row is not inserted.

    Attributes:
        keys: the join key columns.
        guard: a condition on the target row only, which must hold for the row to be updated.
        only_if: an additional update condition, which may reference both rows.
        update: the columns to copy from the source, or a mapping of column to SQL value. Defaults to all columns.
        insert: like `update`, but for inserted rows. Unassigned columns are null.
        newest_by: if set, deduplicate the source by key, keeping the row with the greatest values in these columns.
    """

    keys: Sequence[str]
    guard: str = "true"
    only_if: str = "true"
    update: Assignments = None
    insert: Assignments = None
    newest_by: Sequence[str] | None = None

    @property
    def has_key(self) -> str:
        """SQL condition that is true when all key columns are non-null."""
        return (
            "(" + " AND ".join(f"{quote(key)} IS NOT NULL" for key in self.keys) + ")"
        )


class AmbiguousMergeError(ValueError):
    """Multiple source rows would update the same target row. `conflicts` holds the result of `find_ambiguous_keys`."""

    def __init__(self, conflicts_df: DataFrame, example: Mapping[str, object]):
        super().__init__(
            f"Several source rows would update one target row, for example {dict(example)}."
        )
        self.conflicts = conflicts_df


def find_ambiguous_keys(
    target_df: DataFrame, source_df: DataFrame, spec: Merge
) -> DataFrame:
    """Return keys where multiple `source_rows` match `target_rows` that satisfy the guard, with both counts."""
    keys = list(spec.keys)
    duplicate_keys_df = (
        source_df.groupBy(*keys)
        .agg(F.expr("count(1) AS source_rows"))
        .filter("source_rows > 1")
    )
    updatable_df = _pack_as_struct(target_df, keys, "target").filter(spec.guard)
    return duplicate_keys_df.join(
        updatable_df.groupBy(*keys).agg(F.expr("count(1) AS target_rows")), keys
    )


def merge(target_df: DataFrame, source_df: DataFrame, spec: Merge) -> DataFrame:
    """Return all rows of the merged table, with `__action` set to `keep`, `update` or `insert`.

    Raises `AmbiguousMergeError` rather than choosing between source rows nondeterministically.
    """
    column_types = {
        field.name: type_to_sql(field.dataType) for field in target_df.schema
    }
    updates = _values(spec.update, column_types)
    inserts = _values(spec.insert, column_types)
    action_sql = f"""CASE
        WHEN target IS NULL THEN 'insert'
        WHEN source IS NOT NULL AND ({spec.guard}) AND ({spec.only_if}) THEN 'update'
        ELSE 'keep'
    END"""

    def build_column_sql(name: str) -> str:
        target_sql = f"target.{quote(name)}"
        when_clauses = f"WHEN 'insert' THEN {inserts.get(name, 'NULL')} WHEN 'update' THEN {updates.get(name, target_sql)}"
        return f"CASE {ACTION_COLUMN} {when_clauses} ELSE {target_sql} END AS {quote(name)}"

    null_key_df = _pack_as_struct(
        source_df.filter(f"NOT {spec.has_key}"), spec.keys, "source"
    )
    joined_df = _join_target_and_source(
        target_df, source_df.filter(spec.has_key), spec
    ).unionByName(null_key_df, allowMissingColumns=True)
    return joined_df.selectExpr(
        "target", "source", f"{action_sql} AS {ACTION_COLUMN}"
    ).selectExpr(*map(build_column_sql, column_types), ACTION_COLUMN)


def merge_into(
    table: Table | KeyedTable,
    source_df: DataFrame,
    spec: Merge,
    commit_metadata: CommitMetadata | None = None,
) -> Version:
    """Atomically merge `source_df` into a stored table. On failure, the table is left unchanged.

    For a keyed table, only rows whose keys appear in the source are written. Other tables are fully rewritten.
    """
    observation = Observation()

    def merge_with_metrics(target_df: DataFrame) -> DataFrame:
        inserted_count = F.expr(
            f"count_if({ACTION_COLUMN} = 'insert') AS rows_inserted"
        )
        updated_count = F.expr(f"count_if({ACTION_COLUMN} = 'update') AS rows_updated")
        return (
            merge(target_df, source_df, spec)
            .observe(observation, inserted_count, updated_count)
            .drop(ACTION_COLUMN)
        )

    with table.writing():
        if isinstance(table, KeyedTable) and set(table.keys) <= set(spec.keys):
            matched_df = table.rows_of(source_df.select(*quote_all(table.keys)))
            return table.upsert(
                merge_with_metrics(matched_df),
                marks=commit_metadata,
                counts=lambda: observation.get,
            )
        return table.replace(
            merge_with_metrics(table.read()),
            operation="MERGE",
            marks=commit_metadata,
            counts=lambda: observation.get,
        )


def _join_target_and_source(
    target_df: DataFrame, source_df: DataFrame, spec: Merge
) -> DataFrame:
    """Return each target row once, joined to a matching source row if any, plus all unmatched source rows."""
    keys = list(spec.keys)
    packed_target_df = _pack_as_struct(target_df, keys, "target")
    if spec.newest_by is None:
        conflicts_df = find_ambiguous_keys(target_df, source_df, spec)
        if example := conflicts_df.first():
            raise AmbiguousMergeError(conflicts_df, example.asDict())
        packed_source_df = _pack_as_struct(source_df, keys, "source")
        # Any remaining duplicate keys update nothing, so it does not matter which of their rows is kept.
        deduplicated_df = packed_source_df.dropDuplicates(keys)
    else:
        packed_source_df = deduplicated_df = _pack_as_struct(
            greatest_per_key(source_df, keys, spec.newest_by), keys, "source"
        )
        if not find_hot_keys(target_df, keys):
            return packed_target_df.join(packed_source_df, keys, "full_outer")
    # A full outer join cannot split a hot key across tasks, but a left join plus an anti join can.
    unmatched_df = lookup_join(
        packed_source_df, packed_target_df.drop("target").distinct(), keys, "left_anti"
    )
    return lookup_join(packed_target_df, deduplicated_df, keys).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def _pack_as_struct(df: DataFrame, keys: Sequence[str], alias: str) -> DataFrame:
    return df.selectExpr(*quote_all(keys), f"struct(*) AS {alias}")


def _values(
    assignments: Assignments, column_types: Mapping[str, str]
) -> dict[str, str]:
    """Return the SQL expression for each assigned column, cast to the column's type."""
    if not isinstance(assignments, Mapping):
        assignments = {
            name: f"source.{quote(name)}"
            for name in (column_types if assignments is None else assignments)
        }
    if unknown_columns := assignments.keys() - column_types.keys():
        raise ValueError(f"The target has no column {min(unknown_columns)}.")
    return {
        name: f"CAST({value} AS {column_types[name]})"
        for name, value in assignments.items()
    }
