"""Named data quality rules and the handling of rows that violate them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Literal

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from brookmill.session import unique_name
from brookmill.sqltext import literal
from brookmill.tables import LogTable, Table
from brookmill.tables.base import CommitMetadata

_METRICS_SCHEMA = "update_id STRING, dataset STRING, rule_name STRING, action STRING, passed BIGINT, failed BIGINT"


@dataclass(frozen=True)
class Rule:
    """A SQL condition that every row should satisfy. A null result counts as a failure.

    `warn` keeps a failing row and only counts it, `drop` discards it, and `fail` rejects the whole update.
    """

    name: str
    condition: str
    action: Literal["warn", "drop", "fail"] = "warn"

    def __post_init__(self) -> None:
        if self.action not in ("warn", "drop", "fail"):
            raise ValueError(
                f"Rule {self.name} has the unknown action {self.action!r}."
            )

    @property
    def holds(self) -> str:
        return f"coalesce({self.condition}, false)"


@dataclass(frozen=True)
class RuleMetrics:
    """Passed and failed row counts for one rule in one update."""

    rule_name: str
    action: str
    passed: int
    failed: int


class RuleViolationError(ValueError):
    """Rows violated a `fail` rule. `violations` maps each violated rule to its failed row count."""

    def __init__(self, dataset: str, violations: dict[str, int]):
        summary = ", ".join(
            f"{name} ({row_count} rows)" for name, row_count in violations.items()
        )
        super().__init__(f"The update of {dataset} was rejected by rule {summary}.")
        self.violations = violations


class ValidatedTable:
    """An append-only table that validates every update and records per-rule counts in `<table>_metrics`."""

    def __init__(self, table: Table, rules: Sequence[Rule]):
        if len({rule.name for rule in rules}) != len(rules) or not rules:
            raise ValueError(
                "A checked table needs at least one rule, and each rule its own name."
            )
        self.table = table
        self.rules = list(rules)
        self.metrics: LogTable = table.warehouse.log_table(
            f"{table.name}_metrics", _METRICS_SCHEMA
        )

    def append(
        self,
        df: DataFrame,
        *,
        update_id: str | None = None,
        marks: CommitMetadata | None = None,
    ) -> list[RuleMetrics]:
        """Append the rows that pass all `drop` rules. All rule metrics are collected in one pass, before filtering.

        Raises `RuleViolationError` without committing any rows if a `fail` rule is violated.
        An update retried with the same `update_id` is counted only once.
        """
        update_id = update_id or unique_name("update")
        observation = Observation()
        failure_counts_sql = ", ".join(
            f"count_if(NOT {rule.holds})" for rule in self.rules
        )
        observed_df = df.observe(
            observation,
            F.expr("count(1) AS rows"),
            F.expr(f"array({failure_counts_sql}) AS failures"),
        )
        filtered_df = observed_df.filter(
            " AND ".join(rule.holds for rule in self.rules if rule.action == "drop")
            or "true"
        )
        rule_metrics: list[RuleMetrics] = []

        def validate_and_record_metrics() -> None:
            counts = observation.get
            for rule, failed_count in zip(self.rules, counts["failures"], strict=True):
                rule_metrics.append(
                    RuleMetrics(
                        rule.name,
                        rule.action,
                        counts["rows"] - failed_count,
                        failed_count,
                    )
                )
            if violations := {
                metric.rule_name: metric.failed
                for metric in rule_metrics
                if metric.action == "fail" and metric.failed
            }:
                raise RuleViolationError(self.table.name, violations)
            update_fields = {"update_id": update_id, "dataset": self.table.name}
            self.metrics.record(
                update_id, [update_fields | asdict(metric) for metric in rule_metrics]
            )

        self.table.append(filtered_df, marks=marks, check=validate_and_record_metrics)
        return rule_metrics

    def totals(self) -> DataFrame:
        """Return `passed` and `failed` counts per rule across all accepted updates, or zeros if there are none."""
        zero_rows_sql = ", ".join(
            f"({literal(self.table.name)}, {literal(rule.name)}, {literal(rule.action)}, 0L, 0L)"
            for rule in self.rules
        )
        return (
            self.metrics.read()
            .drop("update_id")
            .union(self.table.spark.sql(f"VALUES {zero_rows_sql}"))
            .groupBy("dataset", "rule_name", "action")
            .agg(F.expr("sum(passed) AS passed"), F.expr("sum(failed) AS failed"))
        )


def split_by_rules(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid and invalid rows. Invalid rows get `broken_rules`: sorted, comma-separated rule names."""
    is_valid_sql = " AND ".join(rule.holds for rule in rules)
    failed_rules_sql = ", ".join(
        f"IF({rule.holds}, NULL, {literal(rule.name)})"
        for rule in sorted(rules, key=lambda r: r.name)
    )
    invalid_df = df.filter(f"NOT ({is_valid_sql})").selectExpr(
        "*", f"concat_ws(',', {failed_rules_sql}) AS broken_rules"
    )
    return df.filter(is_valid_sql), invalid_df
