import pytest

from brookmill.skew import (
    SALT_COLUMN,
    ROWS_PER_TASK_SETTING,
    find_hot_keys,
    lookup_join,
    many_to_many_left_join,
)
from tests.compare import assert_rows, rows_of
from tests.helpers import get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are exact duplicates with key 1 and a sixth have a null key."""
    return spark.range(0, 6_000, numPartitions=12).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 6 = 1 THEN NULL ELSE id % 900 END AS key",
        "IF(id % 3 = 0, 0, id) AS value",
    )


def test_salting_splits_hot_keys_with_duplicate_rows(skewed, configure):
    configure(ROWS_PER_TASK_SETTING, 100)
    hot_keys = find_hot_keys(skewed, ["key"])
    assert len(hot_keys.pieces) == 2
    assert (
        max(
            count
            for *_, count in rows_of(
                hot_keys.split(skewed).groupBy("key", SALT_COLUMN).count()
            )
        )
        < 700
    )


def test_small_input_is_not_sampled(skewed):
    assert not find_hot_keys(skewed, ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, frame, as_if_large, how):
    lookup_df = frame(
        "key BIGINT, label STRING",
        [(1, "hot"), (1, "hot again"), (2, "cold"), (None, "never")],
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert SALT_COLUMN in get_physical_plan(joined_df)
    assert_rows(joined_df, rows_of(skewed.join(lookup_df, "key", how)))


def test_many_to_many_join_handles_hot_keys_in_lookup(skewed, frame, as_if_large):
    left_df = frame(
        "key BIGINT, n INT", [(key, n) for n in range(12) for key in (1, 2, -1, None)]
    )
    joined_df = many_to_many_left_join(left_df, skewed, ["key"])
    assert "__part" in get_physical_plan(joined_df)
    assert_rows(joined_df, rows_of(left_df.join(skewed, "key", "left")))


def test_salted_join_matches_keys_of_different_types(skewed, frame, as_if_large):
    joined_df = lookup_join(skewed, frame("key INT", [(1,)]), ["key"], "inner")
    assert joined_df.count() == 2_000 and SALT_COLUMN in get_physical_plan(joined_df)


def test_lookup_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, skewed, ["key"], "full")
