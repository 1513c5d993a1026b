"""A CDC feed of people and a pure-Python reference model of its expected results."""

from __future__ import annotations

import random

from hypothesis import strategies as st

from brookmill.operators.cdc import ChangeFeed

CHANGE_SCHEMA = "id INT, town STRING, op STRING, seq INT"
CHANGE_FEED = ChangeFeed(
    ["id"],
    ["seq"],
    delete_when="op = 'DELETE'",
    truncate_when="op = 'TRUNCATE'",
    exclude=["op", "seq"],
)

_TOWNS = [None, "", "Ayr", "ayr"]
_OPERATIONS = ["INSERT", "UPDATE", "UPDATE", "DELETE", "delete", None]

changes_strategy = st.lists(
    st.tuples(
        st.sampled_from([None, 1, 2, 3]),
        st.sampled_from(_TOWNS),
        st.sampled_from([*_OPERATIONS, "TRUNCATE"]),
        st.none() | st.integers(0, 8),
    ),
    max_size=25,
)


def generate_random_changes(seed: int, count: int) -> list[tuple]:
    """Generate out-of-order changes with ties, nulls and a hot key that accounts for a third of the rows."""
    rng = random.Random(seed)
    return [
        (
            rng.choice([1, rng.randrange(40), rng.choice([None, *range(40)])]),
            rng.choice(_TOWNS),
            rng.choice(_OPERATIONS),
            rng.choice([None, *range(60)]),
        )
        for _ in range(count)
    ]


def history(changes: list[tuple]) -> list[tuple]:
    """Return the expected SCD Type 2 history as `(id, town, start, end)` tuples."""
    deduplicated: dict[tuple, tuple] = {}
    for key, town, op, seq in changes:
        if None not in (key, seq) and op != "TRUNCATE":
            deduplicated[key, seq] = max(
                deduplicated.get((key, seq), ()),
                (op == "DELETE", town is not None, town or ""),
            )
    return [
        (
            key,
            town if has_town else None,
            seq,
            min((s for k, s in deduplicated if k == key and s > seq), default=None),
        )
        for (key, seq), (deleted, has_town, town) in deduplicated.items()
        if not deleted
    ]


def current(changes: list[tuple]) -> list[tuple]:
    last_truncate_seq = max(
        (seq for _, _, op, seq in changes if op == "TRUNCATE" and seq is not None),
        default=-1,
    )
    return [
        (key, town)
        for key, town, start, end in history(changes)
        if end is None and start > last_truncate_seq
    ]
