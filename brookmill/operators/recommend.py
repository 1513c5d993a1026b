"""Collaborative filtering on purchase history, with best-sellers as the fallback and the baseline.

Buyers are clustered by min-hashes of their purchases (Das et al., "Google News personalization: scalable online
collaborative filtering", 2007). Each purchase is counted once per cluster of its buyer, so the cost is linear.
All functions expect purchases as distinct (`buyer`, `item`) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.operators.ordered import number_rows
from brookmill.operators.picking import top_per_group
from brookmill.operators.tallies import count_cooccurrences, sum_weighted_votes
from brookmill.session import materialize, estimate_task_count
from brookmill.skew import HotKeys, find_hot_keys, lookup_join

CLUSTERS_PER_BUYER = 8
# Number of candidate items each cluster generates per requested recommendation.
CANDIDATES_PER_RECOMMENDATION = 2
# Smoothing term added to the cluster size, so that a few chance purchases do not produce a high score.
SHRINKAGE = 5

_RANKS_PER_BLOCK = 1_024
_SCORE_TYPE = "DECIMAL(18, 16)"
# Fixed-point representation of a score of 1. Integer sums do not depend on the order of addition.
_SCORE_SCALE = 10**16
_FALLBACK_WEIGHT = _SCORE_SCALE // 10**6
_EXCLUSION_WEIGHT = -(CLUSTERS_PER_BUYER + 1) * _SCORE_SCALE


def rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Return `rank`, `item` and `buyers`, ranked by descending buyer count with ties broken by ascending item."""
    counts = purchases.groupBy("item").agg(
        F.expr("count(1) AS buyers"), F.expr("-count(1) AS descending")
    )
    return number_rows(counts, ["descending", "item"], "rank").drop("descending")


def recommend(purchases: DataFrame, popular_items: DataFrame, k: int) -> DataFrame:
    """Return the top `k` unpurchased items for each buyer as `buyer`, `item`, `score` and `place`.

    An item's score is the fraction of a cluster's members that bought it, summed over the buyer's clusters.
    """
    hot_buyers = find_hot_keys(purchases, ["buyer"])
    memberships = top_per_group(
        purchases, ["buyer"], "xxhash64(item), item", CLUSTERS_PER_BUYER
    )
    clusters = materialize(
        memberships.groupBy("buyer").agg(F.expr("collect_list(item) AS clusters"))
    )
    buyer_items = materialize(
        _group_items_by_buyer(purchases, hot_buyers).join(clusters, "buyer")
    )
    num_candidates = CANDIDATES_PER_RECOMMENDATION * k + 1
    model = materialize(_build_cluster_candidates(buyer_items, num_candidates))

    members = clusters.selectExpr("buyer", "explode(clusters) AS cluster")
    member_count = members.count()
    hot_clusters = find_hot_keys(members, ["cluster"])
    candidates = (
        hot_clusters.split(members)
        .repartition(
            estimate_task_count(purchases.sparkSession, member_count),
            *hot_clusters.join_keys,
        )
        .join(hot_clusters.replicate(model), hot_clusters.join_keys)
        .select("buyer", "choices", "weights")
        .union(_build_fallback_candidates(buyer_items, popular_items, k))
    )
    return _select_top_k(
        sum_weighted_votes(
            candidates,
            hot_buyers,
            member_count * num_candidates + _max_fallback_votes(buyer_items, k),
        ),
        k,
    )


def recommend_best_sellers(
    purchases: DataFrame, popular_items: DataFrame, k: int
) -> DataFrame:
    """Return the `k` most popular unpurchased items for each buyer, with the same schema as `recommend`."""
    hot_buyers = find_hot_keys(purchases, ["buyer"])
    buyer_items = materialize(_group_items_by_buyer(purchases, hot_buyers))
    return _select_top_k(
        sum_weighted_votes(
            _build_fallback_candidates(buyer_items, popular_items, k),
            hot_buyers,
            _max_fallback_votes(buyer_items, k),
        ),
        k,
    )


def count_hits(recommendations: DataFrame, later_purchases: DataFrame) -> int:
    """Count the recommendations that the buyer later purchased."""
    return recommendations.join(later_purchases, ["buyer", "item"], "left_semi").count()


def _group_items_by_buyer(purchases: DataFrame, hot_buyers: HotKeys) -> DataFrame:
    """Collect the `items` of each `buyer` into one row, or into several rows if the buyer is a hot key."""
    return (
        hot_buyers.split(purchases)
        .groupBy(*hot_buyers.join_keys)
        .agg(F.expr("collect_list(item) items"))
        .select("buyer", "items")
    )


def _build_cluster_candidates(buyer_items: DataFrame, num_candidates: int) -> DataFrame:
    """Return one row per `cluster` with its most purchased items and their weights."""
    item_counts = count_cooccurrences(
        buyer_items.select("clusters", "items"), "cluster"
    )
    # Every member bought the item used as the cluster ID, so max(total) is the cluster size.
    score_expr = f"CAST(total / (max(total) OVER (PARTITION BY cluster) + {SHRINKAGE}) AS {_SCORE_TYPE})"
    return (
        top_per_group(item_counts, ["cluster"], "total DESC, choice", num_candidates)
        .selectExpr(
            "cluster", "choice", f"bigint({score_expr} * {_SCORE_SCALE}BD) AS weight"
        )
        .groupBy("cluster")
        .agg(F.expr("collect_list(struct(choice, weight)) AS votes"))
        .selectExpr("cluster", "votes.choice AS choices", "votes.weight AS weights")
    )


def _build_fallback_candidates(
    buyer_items: DataFrame, popular_items: DataFrame, k: int
) -> DataFrame:
    """Give a small weight to enough best-sellers that `k` remain after purchased items are excluded.

    Purchased items are excluded with a large negative weight, which avoids an anti join.
    """
    rank_blocks = (
        popular_items.groupBy(
            F.expr(f"rank - (rank - 1) % {_RANKS_PER_BLOCK} AS first")
        )
        .agg(
            F.expr(
                f"sort_array(collect_list(struct({_FALLBACK_WEIGHT}L - rank AS weight, item)), false) AS votes"
            )
        )
        .selectExpr("first", "votes.item AS choices", "votes.weight AS weights")
    )
    required_blocks = (
        buyer_items.groupBy("buyer")
        .agg(F.expr(f"sum(size(items)) + {k} AS last"))
        .selectExpr("*", f"explode(sequence(1L, last, {_RANKS_PER_BLOCK})) AS first")
        .selectExpr(
            "buyer",
            "first",
            f"int(least(last - first + 1, {_RANKS_PER_BLOCK})) AS ranks",
        )
    )
    best_sellers = lookup_join(
        required_blocks, rank_blocks, ["first"], "inner"
    ).selectExpr(
        "buyer",
        "slice(choices, 1, ranks) AS choices",
        "slice(weights, 1, ranks) AS weights",
    )
    return best_sellers.union(
        buyer_items.selectExpr(
            "buyer", "items", f"array_repeat({_EXCLUSION_WEIGHT}L, size(items))"
        )
    )


def _max_fallback_votes(buyer_items: DataFrame, k: int) -> int:
    """Return an upper bound on the number of votes in the fallback candidates."""
    return buyer_items.selectExpr(f"nvl(sum(2L * size(items) + {k}), 0)").first()[0]


def _select_top_k(totals: DataFrame, k: int) -> DataFrame:
    # Both branches round to the nearest double. The faster one requires a total exactly representable as a double.
    score_expr = f"IF(total < {2**53}L, total / {_SCORE_SCALE}D, double(CAST(total AS DECIMAL(18, 0)) / {_SCORE_SCALE}BD))"
    scored = totals.filter("total > 0").selectExpr(
        "buyer", "choice AS item", f"{score_expr} AS score"
    )
    return top_per_group(scored, ["buyer"], "score DESC, item", k)
