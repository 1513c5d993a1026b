"""Exact item co-occurrence counts for baskets of any size.

Only baskets within a size threshold are exploded into pairs, which bounds the cost per input row. Larger "bulk"
baskets are distributed across tasks by `BulkBaskets`. The threshold affects performance but not the result.
"""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from brookmill.operators.bulk_baskets import BLOCK_CLASSES, BulkBaskets
from brookmill.operators.picking import top_per_group
from brookmill.operators.tallies import count_cooccurrences
from brookmill.session import materialize, materialize_with_count, estimate_task_count
from brookmill.skew import lookup_join

MAX_EXPLODED_BASKET_SIZE = 512


class Baskets:
    """Co-occurrence queries over the (basket, item) rows in `lines`. Duplicates and rows with nulls are ignored.

    Attributes:
        pairs: `item`, `other` and their non-bulk co-occurrence count `together`; symmetric, including self-pairs.
        bulk_lines: the distinct `basket` and `item` rows of the bulk baskets, or None if there are none.
    """

    def __init__(
        self,
        lines: DataFrame,
        max_unfolded_lines: int = MAX_EXPLODED_BASKET_SIZE,
        block_classes: int = BLOCK_CLASSES,
    ):
        lines = lines.toDF("basket", "item").filter(
            "basket IS NOT NULL AND item IS NOT NULL"
        )
        is_oversized = f"count > {max_unfolded_lines}"
        observation = Observation()
        sizes = (
            lines.groupBy("basket")
            .count()
            .observe(observation, F.expr("nvl(sum(count), 0) AS lines"))
        )
        large_baskets, large_count = materialize_with_count(
            sizes.filter(is_oversized).select("basket")
        )
        self.bulk_lines: DataFrame | None = None
        self._bulk: BulkBaskets | None = None
        if large_count:
            # A basket counts as bulk only if it still exceeds the threshold after deduplication.
            large_lines = materialize(
                lookup_join(lines, large_baskets, ["basket"], "left_semi").distinct()
            )
            oversized = (
                large_lines.groupBy("basket")
                .count()
                .filter(is_oversized)
                .select("basket")
            )
            bulk_baskets, bulk_count = materialize_with_count(oversized)
            if bulk_count:
                self.bulk_lines = materialize(
                    lookup_join(large_lines, bulk_baskets, ["basket"], "left_semi")
                )
                self._bulk = BulkBaskets(self.bulk_lines, block_classes)
                large_lines = lookup_join(
                    large_lines, bulk_baskets, ["basket"], "left_anti"
                )
            lines = lookup_join(lines, large_baskets, ["basket"], "left_anti").union(
                large_lines
            )
        self.pairs = _count_pairs(lines, observation.get["lines"])

    def store(self) -> Self:
        """Materialize the non-bulk pairs to shared storage to avoid recomputing them on repeated use."""
        self.pairs = materialize(self.pairs)
        return self

    def top_partners(self, k: int) -> DataFrame:
        """Return the top `k` `other` items per `item` by co-occurrence count. Ties go to the smaller item.

        Also returns the rank (`place`), the co-occurrence count (`together`) and the item's basket count (`baskets`).
        """
        order_by = "other = item DESC, together DESC, other"
        top_pairs = top_per_group(self.pairs, ["item"], order_by, k + 1)
        if self._bulk:
            # A pair found only in bulk or only in non-bulk baskets must be in that group's top k to qualify overall.
            candidates = (
                self._bulk.with_shared(self._bulk.among_items(self.pairs))
                .selectExpr("item", "other", "together + in_bulk AS together")
                .union(top_pairs.drop("place"))
                .union(self._bulk.strongest(k + 1))
                .union(
                    self.bulk_lines.groupBy("item")
                    .count()
                    .select("item", "item", "count")
                )
                .groupBy("item", "other")
                .agg(F.expr("max(together) AS together"))
            )
            top_pairs = top_per_group(candidates, ["item"], order_by, k + 1)
        return (
            top_pairs.selectExpr("item", "place - 1 AS place", "other", "together")
            .selectExpr("*", "max(together) OVER (PARTITION BY item) AS baskets")
            .filter("place > 0")
        )

    def partner_counts(self) -> DataFrame:
        """Count the distinct co-occurring items (`partners`) per `item`, omitting items that have none."""
        counts = self.pairs.selectExpr("item", "1L AS reach")
        if self._bulk:
            double_counted = self._bulk.with_shared(
                self._bulk.among_items(self.pairs)
            ).filter("in_bulk > 0")
            counts = counts.union(self._bulk.reach()).union(
                double_counted.selectExpr("item", "-1L")
            )
        return (
            counts.groupBy("item")
            .agg(F.expr("sum(reach) - 1 AS partners"))
            .filter("partners > 0")
        )


def _count_pairs(lines: DataFrame, line_count: int) -> DataFrame:
    """Count item pairs in baskets within the size threshold. Replicate each basket per item to avoid shuffling pairs."""
    partitioned = lines.repartition(
        estimate_task_count(lines.sparkSession, line_count), "basket"
    )
    baskets = materialize(
        partitioned.groupBy("basket")
        .agg(F.expr("collect_set(item) AS items"))
        .select("items")
    )
    return count_cooccurrences(
        baskets.selectExpr("items", "items AS others"), "item"
    ).toDF("item", "other", "together")
