"""PageRank on the item co-occurrence graph, with edges weighted by the number of shared baskets."""

from __future__ import annotations

import math
from contextlib import ExitStack
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.operators.cooccurrence import Baskets
from brookmill.session import checkpoint, materialize_with_count, estimate_task_count
from brookmill.skew import lookup_join

_ITERATIONS_PER_CHECKPOINT = 4
# A task buffers only the endpoints and streams the edges, so it can handle more edges than buffered rows.
_LINKS_PER_BUFFERED_ROW = 4


class _WeightedSum:
    """Static (source, target, weight) edges from `source_count` sources, partitioned once into a 2D grid of tiles.

    An edge's source determines its grid row and its target determines its grid column. Each iteration replicates a
    value across one row and aggregates a sum from one column, so it shuffles a few records per item and none per edge.
    This also spreads the edges of high-degree nodes across partitions.
    """

    def __init__(self, edges: DataFrame, source_count: int):
        edge_count = edges.count()
        task_count = estimate_task_count(
            edges.sparkSession, edge_count // _LINKS_PER_BUFFERED_ROW
        )
        self._columns = max(1, min(math.isqrt(task_count), edge_count // source_count))
        self._rows = math.ceil(task_count / self._columns)
        self._links = self._to_tiles(
            edges.toDF("source", "target", "weight"),
            f"pmod(hash(target), {self._columns})",
        )

    def __enter__(self) -> Self:
        self._links = self._links.sortWithinPartitions("target").persist()
        # Spark only reuses a cache's partitioning and sort order once it has been materialized.
        self._links.count()
        return self

    def __exit__(self, *_: object) -> None:
        self._links.unpersist()

    def divide(self, values: DataFrame) -> Self:
        """Divide each edge's weight by the value of its source."""
        self._links = self._with_value(values).selectExpr(
            "tile", "source", "target", "weight / value AS weight"
        )
        return self

    def terms(self, values: DataFrame) -> DataFrame:
        """Return each edge's weighted contribution to its `target`, given (source, value) rows."""
        return self._with_value(values).selectExpr("target", "weight * value AS value")

    def _with_value(self, values: DataFrame) -> DataFrame:
        replicas = values.toDF("source", "value").selectExpr(
            "*", f"explode(sequence(0, {self._columns - 1})) AS copy"
        )
        return self._links.join(
            self._to_tiles(replicas, "copy").hint("shuffle_hash"), ["tile", "source"]
        )

    def _to_tiles(self, df: DataFrame, grid_column_expr: str) -> DataFrame:
        tile_expr = f"int(pmod(xxhash64(source), {self._rows})) * {self._columns} + {grid_column_expr} AS tile"
        return df.selectExpr("*", tile_expr).repartitionById(
            self._rows * self._columns, "tile"
        )


def page_rank(
    baskets: Baskets, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each `item` that co-occurs with another. Scores start equal and always sum to 1.

    Bulk baskets are not exploded into pairs. Instead, contributions are summed per basket, and each item receives
    the basket total minus its own contribution.
    """
    edges, strengths = _compute_links_and_strengths(baskets)
    items, item_count = materialize_with_count(strengths)
    scores = items.selectExpr("item", f"{1 / max(item_count, 1)}D AS score")
    if not item_count:
        return scores

    def normalize_weights(out_edges: DataFrame) -> _WeightedSum:
        return _WeightedSum(out_edges, item_count).divide(items)

    bulk_lines = baskets.bulk_lines
    score_expr = f"{(1 - damping) / item_count}D + {damping}D * sum(value)"
    with ExitStack() as stack:
        item_to_item = stack.enter_context(normalize_weights(edges))
        if bulk_lines is not None:
            basket_count = bulk_lines.select("basket").distinct().count()
            to_basket = stack.enter_context(
                normalize_weights(bulk_lines.selectExpr("item", "basket", "1"))
            )
            from_basket = stack.enter_context(
                _WeightedSum(
                    bulk_lines.selectExpr("basket", "item", "1D"), basket_count
                )
            )
        for iteration in range(1, iterations + 1):
            contributions = item_to_item.terms(scores)
            if bulk_lines is not None:
                basket_totals = to_basket.terms(scores).groupBy("target").sum("value")
                contributions = contributions.union(from_basket.terms(basket_totals))
            scores = contributions.groupBy("target").agg(F.expr(score_expr))
            if (
                bulk_lines is not None
                or iteration % _ITERATIONS_PER_CHECKPOINT == 0
                or iteration == iterations
            ):
                scores = checkpoint(scores)
    return scores.toDF("item", "score")


def _compute_links_and_strengths(baskets: Baskets) -> tuple[DataFrame, DataFrame]:
    """Return the direct item-to-item edges and each item's strength (weighted degree).

    Negative self-loops cancel each item's own contribution to the bulk basket totals.
    """
    edges = baskets.pairs.filter("item <> other")
    weights = edges.select("item", "together")
    if (bulk_lines := baskets.bulk_lines) is not None:
        self_loops = (
            bulk_lines.groupBy("item").count().selectExpr("item", "item", "-count")
        )
        partner_counts = bulk_lines.groupBy("basket").agg(
            F.expr("count(1) - 1 AS partners")
        )
        edges = edges.union(self_loops)
        weights = weights.union(
            lookup_join(bulk_lines, partner_counts, ["basket"], "inner").select(
                "item", "partners"
            )
        )
    return edges, weights.groupBy("item").agg(
        F.expr("sum(together) AS strength")
    ).filter("strength > 0")
