"""Helpers for building arrays and transforming their elements without exploding rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def add_to_each(column: Column | str, amount: Column | int) -> Column:
    """Add `amount` to every element using 64-bit arithmetic. Sums that overflow are null."""
    addend = F.lit(amount).cast("bigint")
    return F.transform(column, lambda x: F.try_add(x, addend))


def add_to_each_nested(column: Column | str, amount: Column | int) -> Column:
    """Add `amount` to every number in an array of arrays, preserving the nesting."""
    return F.transform(column, lambda inner_array: add_to_each(inner_array, amount))


def add_position(column: Column | str) -> Column:
    """Add each element's zero-based index to its value."""
    return F.transform(column, lambda x, i: F.try_add(x, i.cast("bigint")))


def random_integers(seeds: Iterable[int], upper_bound: int) -> Column:
    """Return an array with one uniform random integer in [0, `upper_bound`) per seed.

    The same seed produces the same value within a row, and across runs with identical partitioning.
    """
    elements_sql = ", ".join(
        f"CAST(rand({seed}) * {upper_bound} AS INT)" for seed in seeds
    )
    return F.expr(f"array({elements_sql})")
