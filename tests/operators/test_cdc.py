from hypothesis import HealthCheck, given, settings

from brookmill.operators.audits import (
    build_arrival_report,
    audit_change_feed,
    find_key_violations,
)
from brookmill.operators.cdc import (
    ChangeFeed,
    build_scd_type1,
    diff_snapshots,
    build_scd_type2,
)
from tests import change_model
from tests.change_model import CHANGE_SCHEMA, CHANGE_FEED
from tests.compare import assert_rows

# Eight change events for four users, in arrival order. The last two arrive late, one of them after a delete.
USER_SCHEMA = "id INT, name STRING, city STRING, op STRING, seq INT"
USER_CHANGES = [
    (124, "Raul", "Oaxaca", "INSERT", 1),
    (123, "Isabel", "Monterrey", "INSERT", 1),
    (125, "Mercedes", "Tijuana", "INSERT", 2),
    (126, "Lily", "Cancun", "INSERT", 2),
    (123, None, None, "DELETE", 6),
    (125, "Mercedes", "Guadalajara", "UPDATE", 6),
    (125, "Mercedes", "Mexicali", "UPDATE", 5),
    (123, "Isabel", "Chihuahua", "UPDATE", 5),
]


def test_sequence_takes_precedence_over_arrival_order(frame):
    assert_rows(
        build_scd_type1(frame(USER_SCHEMA, USER_CHANGES), CHANGE_FEED),
        [
            (124, "Raul", "Oaxaca"),
            (125, "Mercedes", "Guadalajara"),
            (126, "Lily", "Cancun"),
        ],
    )


def test_scd2_splits_intervals_on_late_changes_and_closes_them_on_delete(frame):
    assert_rows(
        build_scd_type2(frame(USER_SCHEMA, USER_CHANGES), CHANGE_FEED).drop("name"),
        [
            (123, "Monterrey", 1, 5),
            (123, "Chihuahua", 5, 6),
            (124, "Oaxaca", 1, None),
            (125, "Tijuana", 2, 5),
            (125, "Mexicali", 5, 6),
            (125, "Guadalajara", 6, None),
            (126, "Cancun", 2, None),
        ],
    )


def test_truncate_discards_all_changes_up_to_its_sequence(frame):
    truncates = [
        (None, None, None, "TRUNCATE", 2),
        (None, None, None, "TRUNCATE", None),
    ]
    assert_rows(
        build_scd_type1(frame(USER_SCHEMA, USER_CHANGES + truncates), CHANGE_FEED),
        [(125, "Mercedes", "Guadalajara")],
    )


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(change_model.changes_strategy)
def test_scd1_and_scd2_match_reference_model_for_any_feed(frame, changes):
    assert_rows(
        build_scd_type1(frame(CHANGE_SCHEMA, changes), CHANGE_FEED),
        change_model.current(changes),
    )
    assert_rows(
        build_scd_type2(frame(CHANGE_SCHEMA, changes), CHANGE_FEED),
        change_model.history(changes),
    )


def test_scd2_matches_reference_model_for_hot_key(frame, as_if_large):
    changes = change_model.generate_random_changes(seed=1, count=400)
    assert_rows(
        build_scd_type2(frame(CHANGE_SCHEMA, changes), CHANGE_FEED),
        change_model.history(changes),
    )


def test_supports_composite_keys_and_sequences(frame):
    changes = frame(
        "a INT, b INT, day INT, n INT, v STRING",
        [(1, 1, 2, 1, "x"), (1, 1, 1, 9, "y"), (1, 2, 1, 1, "z"), (1, 2, 5, None, "-")],
    )
    assert_rows(
        build_scd_type1(changes, ChangeFeed(["a", "b"], ["day", "n"])),
        [(1, 1, 2, 1, "x"), (1, 2, 1, 1, "z")],
    )


def test_scd2_creates_versions_only_for_tracked_changes(frame, any_size):
    towns = ["A"] * 20 + [None] * 20 + ["gone"] * 2 + [None] * 18
    changes = frame(
        CHANGE_SCHEMA,
        [
            (1, town, "DELETE" if town == "gone" else "UPDATE", seq)
            for seq, town in enumerate(towns)
        ],
    )
    assert_rows(
        build_scd_type2(changes, CHANGE_FEED, track=["town"]),
        [(1, "A", 0, 20), (1, None, 20, 40), (1, None, 42, None)],
    )


def test_snapshot_diff_is_null_safe(frame):
    old_df = frame("id INT, v STRING", [(1, None), (2, "a"), (3, "b")])
    new_df = frame("id INT, v STRING", [(1, None), (2, None), (4, None)])
    assert_rows(
        diff_snapshots(old_df, new_df, ["id"]),
        [(2, "UPDATE", None), (3, "DELETE", "b"), (4, "INSERT", None)],
    )


def test_key_audit_distinguishes_duplicates_from_conflicts(frame):
    df = frame(
        "id INT, v ARRAY<INT>",
        [(1, [1]), (2, [None]), (2, [None]), (3, [1, 2]), (3, [2, 1]), (None, None)],
    )
    assert_rows(find_key_violations(df, ["id"]), [(2, 2, 1), (3, 2, 2), (None, 1, 1)])


def test_feed_audit_counts_each_issue_type(frame):
    changes = [
        *[(1, "A", "UPDATE", 1)] * 2,
        (1, "B", "update", 1),
        (None, "A", None, 2),
        (None, None, "TRUNCATE", 2),
    ]
    assert_rows(
        audit_change_feed(frame(CHANGE_SCHEMA, changes), "id", "op", "seq"),
        [
            ("null_key", 1),
            ("null_sequence", 0),
            ("unknown_operation", 2),
            ("repeat", 1),
            ("conflict", 3),
        ],
    )


def test_arrival_report_compares_with_earlier_deliveries_only(frame):
    changes = [
        (*change, d)
        for change, d in zip(USER_CHANGES, [1, 1, 1, 1, 2, 2, 4, 4], strict=True)
    ]
    edge_cases = [
        (125, "", "", "UPDATE", 6, 4),
        (None, "", "", "UPDATE", 1, 4),
        (9, "", "", "UPDATE", None, 5),
    ]
    assert_rows(
        build_arrival_report(
            frame(f"{USER_SCHEMA}, d INT", changes + edge_cases), CHANGE_FEED, "d"
        ),
        [
            (1, 0, 4, 0, 0, 0, 0),
            (2, 0, 0, 2, 0, 0, 0),
            (4, 1, 0, 0, 1, 1, 1),
            (5, 1, 0, 0, 0, 0, 0),
        ],
    )
