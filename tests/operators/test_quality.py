import pytest

from brookmill.operators.quality import (
    ValidatedTable,
    Rule,
    RuleMetrics,
    RuleViolationError,
    split_by_rules,
)
from tests.compare import assert_rows

SCHEMA = "id INT, n INT"
ROWS = [(1, 1), (2, 0), (3, None), (None, 1), (None, -1)]
HAS_ID_RULE = Rule("has_id", "id IS NOT NULL", "drop")
POSITIVE_RULE = Rule("positive", "n > 0")


def test_rule_metrics_are_computed_before_rows_are_dropped(warehouse, frame):
    target = ValidatedTable(warehouse.table("orders"), [HAS_ID_RULE, POSITIVE_RULE])
    assert_rows(
        target.totals(),
        [("orders", "has_id", "drop", 0, 0), ("orders", "positive", "warn", 0, 0)],
    )
    assert target.append(frame(SCHEMA, ROWS)) == [
        RuleMetrics("has_id", "drop", 3, 2),
        RuleMetrics("positive", "warn", 2, 3),
    ]
    target.append(frame(SCHEMA, ROWS[3:]))
    target.append(frame(SCHEMA, []))
    assert_rows(target.table.read(), ROWS[:3])
    assert_rows(
        target.totals(),
        [("orders", "has_id", "drop", 3, 4), ("orders", "positive", "warn", 3, 4)],
    )


def test_fail_action_rejects_entire_batch(warehouse, frame, spark):
    target = ValidatedTable(
        warehouse.table("orders"), [Rule("has_id", "id IS NOT NULL", "fail")]
    )
    target.append(frame(SCHEMA, ROWS[:1]))
    with pytest.raises(RuleViolationError, match="has_id") as exc_info:
        target.append(frame(SCHEMA, ROWS[1:]))
    assert exc_info.value.violations == {"has_id": 2}
    assert_rows(spark.table(target.table.full_name).select("id", "n"), ROWS[:1])


def test_split_lists_all_violated_rules_in_sorted_order(frame):
    valid_df, invalid_df = split_by_rules(
        frame(SCHEMA, ROWS), [POSITIVE_RULE, HAS_ID_RULE]
    )
    assert_rows(valid_df, [(1, 1)])
    assert_rows(
        invalid_df,
        [
            (2, 0, "positive"),
            (3, None, "positive"),
            (None, 1, "has_id"),
            (None, -1, "has_id,positive"),
        ],
    )


def test_rejects_unknown_actions_and_duplicate_rule_names(warehouse):
    with pytest.raises(ValueError, match="unknown action"):
        Rule("any", "true", "ignore")
    with pytest.raises(ValueError, match="own name"):
        ValidatedTable(warehouse.table("orders"), [HAS_ID_RULE, HAS_ID_RULE])
