"""Connected components of a graph with 64-bit node IDs, using randomized contraction.

Each iteration merges every node into its neighbor with the lowest random priority. This removes a constant fraction
of the nodes for any graph topology, including long chains (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). Iteration continues until no edges remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.session import materialize, materialize_with_count
from brookmill.skew import lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of a two-column edge list, omitting nodes that have only self-loops.

    Returns `node`, `component` (the smallest node ID in the component) and `size` (its node count).
    """
    remaining_edges, edge_count = materialize_with_count(
        _normalize_edges(edges.toDF("a", "b"))
    )
    mappings = []
    while edge_count:
        mappings.append(
            materialize(_find_merge_targets(remaining_edges, len(mappings)))
        )
        remaining_edges, edge_count = materialize_with_count(
            _contract_edges(remaining_edges, mappings[-1])
        )
    if not mappings:
        return remaining_edges.selectExpr("a AS node", "a AS component", "0L AS size")

    # Identify each component by the iteration in which it contracted to a single node, plus that node's ID.
    *earlier_mappings, last_mapping = mappings
    labels = last_mapping.selectExpr(
        "node", f"{len(earlier_mappings)} AS pass", "target AS label"
    )
    for index, mapping in reversed(list(enumerate(earlier_mappings))):
        labeled = lookup_join(
            mapping, labels.withColumnRenamed("node", "target"), ["target"]
        )
        labels = materialize(
            labeled.selectExpr(
                "node", f"nvl(pass, {index}) AS pass", "nvl(label, target) AS label"
            )
        )

    components = labels.groupBy("pass", "label").agg(
        F.expr("min(node) AS component"), F.expr("count(1) AS size")
    )
    return lookup_join(labels, components, ["pass", "label"], "inner").select(
        "node", "component", "size"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each `node` to its merge `target` for this iteration: itself or a neighbor, whichever ranks lowest.

    The first iteration ranks by ID because inputs are often stars around the smallest ID, which then contract at once.
    """
    rank = f"xxhash64({iteration}, {{}})".format if iteration else str
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"IF({rank('a')} < {rank('b')}, a, b) AS choice"
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(choice, {rank('choice')}) AS target")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = lookup_join(
            edges, mapping.withColumnRenamed("node", endpoint), [endpoint], "inner"
        )
        edges = joined.drop(endpoint).withColumnRenamed("target", endpoint)
    return _normalize_edges(edges)
