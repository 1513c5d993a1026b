import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import pytest

from brookmill.operators.centrality import page_rank
from brookmill.operators.components import connected_components
from brookmill.operators.cooccurrence import Baskets
from brookmill.session import ROWS_IN_MEMORY_SETTING
from brookmill.skew import ROWS_PER_TASK_SETTING
from tests.compare import assert_rows, rows_of

LINE_ITEM_SCHEMA = "basket BIGINT, item BIGINT"


def generate_line_items():
    """Generate small baskets, three overlapping large ones, a hot item, duplicates, nulls and isolated items."""
    rng = random.Random(4)
    line_items = [
        (rng.randrange(60), rng.choice([0, rng.randrange(70)])) for _ in range(180)
    ]
    line_items += [
        (basket, item)
        for basket, size in ((100, 60), (101, 30), (102, 12))
        for item in rng.sample(range(80), size)
    ]
    return [
        *line_items,
        *line_items[:20],
        *[(103, 500)] * 15,
        (None, 1),
        (None, 2),
        (1, None),
        (104, 501),
    ]


def count_cooccurrences(line_items):
    baskets = defaultdict(set)
    for basket, item in line_items:
        if None not in (basket, item):
            baskets[basket].add(item)
    cooccurrences = defaultdict(Counter)
    for items in baskets.values():
        for item, other in permutations(items, 2):
            cooccurrences[item][other] += 1
    return cooccurrences, Counter(item for items in baskets.values() for item in items)


@pytest.mark.parametrize("max_unfolded_lines", [1_000, 8, 1])
def test_cooccurrences_are_exact_for_any_bulk_basket_threshold(
    frame, max_unfolded_lines
):
    line_items = generate_line_items()
    cooccurrences, item_counts = count_cooccurrences(line_items)
    baskets = Baskets(
        frame(LINE_ITEM_SCHEMA, line_items), max_unfolded_lines, block_classes=7
    )
    assert_rows(
        baskets.partner_counts(),
        [(item, len(neighbors)) for item, neighbors in cooccurrences.items()],
    )
    assert_rows(
        baskets.top_partners(3),
        [
            (item, rank, other, neighbors[other], item_counts[item])
            for item, neighbors in cooccurrences.items()
            for rank, other in enumerate(
                sorted(neighbors, key=lambda other: (-neighbors[other], other))[:3],
                start=1,
            )
        ],
    )


def test_pairs_per_task_are_bounded_when_an_item_is_in_every_basket(spark, configure):
    configure(ROWS_IN_MEMORY_SETTING, 1_000)
    configure(ROWS_PER_TASK_SETTING, 200)
    df = spark.range(10_000).selectExpr(
        "id DIV 5 AS basket", "IF(id % 5 = 0, 0, id) AS item"
    )
    pairs_per_task = dict(
        rows_of(
            Baskets(df)
            .pairs.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
    )
    assert (
        sum(pairs_per_task.values()) == 2_000 * 24 + 1
        and max(pairs_per_task.values()) < 2_500
    )


def test_duplicate_line_items_do_not_count_toward_bulk_threshold(spark):
    baskets = Baskets(spark.range(2_000).selectExpr("0 AS basket", "id % 2 AS item"))
    assert baskets.bulk_lines is None
    assert_rows(baskets.top_partners(5), [(0, 1, 1, 1, 1), (1, 1, 0, 1, 1)])


def test_huge_basket_is_not_exploded_into_pairs(spark):
    num_items = 200_000
    baskets = Baskets(spark.range(num_items).selectExpr("0 AS basket", "id"))
    assert_rows(
        baskets.partner_counts().groupBy("partners").count(),
        [(num_items - 1, num_items)],
    )
    assert_rows(
        baskets.top_partners(1).groupBy("other").count(), [(0, num_items - 1), (1, 1)]
    )


def test_huge_basket_is_not_exploded_when_it_overlaps_many_bulk_baskets(spark):
    """The 20,000 smaller baskets split the huge one into 20,000 equivalence classes, too many to cross join."""
    num_items = 200_000
    df = spark.range(num_items).selectExpr(
        "explode(array(-1, id DIV 10)) AS basket", "id"
    )
    baskets = Baskets(df, max_unfolded_lines=8)
    assert_rows(
        baskets.partner_counts().groupBy("partners").count(),
        [(num_items - 1, num_items)],
    )
    top_pairs = baskets.top_partners(1).selectExpr(
        "other - item DIV 10 * 10 AS offset", "together"
    )
    assert_rows(
        top_pairs.groupBy("offset", "together").count(),
        [(0, 2, 180_000), (1, 2, 20_000)],
    )


@pytest.mark.parametrize("max_unfolded_lines", [1_000, 8])
def test_page_rank_matches_reference_power_iteration(
    frame, any_size, max_unfolded_lines
):
    line_items = generate_line_items()
    cooccurrences, _ = count_cooccurrences(line_items)
    scores = dict.fromkeys(cooccurrences, 1 / len(cooccurrences))
    for _ in range(5):
        scores = {
            item: 0.15 / len(cooccurrences)
            + 0.85
            * sum(
                scores[other] * weight / cooccurrences[other].total()
                for other, weight in neighbors.items()
            )
            for item, neighbors in cooccurrences.items()
        }
    assert_rows(
        page_rank(
            Baskets(frame(LINE_ITEM_SCHEMA, line_items), max_unfolded_lines).store(),
            iterations=5,
        ),
        scores.items(),
    )


def test_randomly_overlapping_large_baskets_do_not_materialize_pairs(spark, written):
    df = (
        spark.range(20 * 4_500)
        .selectExpr("id % 20 AS basket", "id DIV 20 AS item")
        .filter("hash(id) % 2 = 0")
    )
    baskets = Baskets(df).store()
    assert (
        baskets.top_partners(5).count()
        == 5 * baskets.partner_counts().filter("partners > 2000").count()
        == 22_500
    )
    assert (
        max(spark.read.parquet(folder).count() for folder, _ in written) <= df.count()
    )


def test_page_rank_excludes_isolated_items(frame):
    assert page_rank(Baskets(frame(LINE_ITEM_SCHEMA, [(1, 1), (2, 2)]))).count() == 0


def test_connected_components_handles_chains_stars_and_pairs(frame, any_size):
    rng = random.Random(5)
    shuffled = rng.sample(range(-50, 50), 100)
    ordered = list(range(100, 160))
    star = list(range(2**40, 2**40 + 30))
    edges = [
        *pairwise(shuffled),
        *pairwise(ordered),
        *[(star[-1], leaf) for leaf in star],
        (900, 901),
        (901, 900),
        (999, 999),
    ]
    expected = [
        (node, min(nodes), len(nodes))
        for nodes in (shuffled, ordered, star, [900, 901])
        for node in nodes
    ]
    assert_rows(connected_components(frame("a BIGINT, b BIGINT", edges)), expected)


def test_connected_components_ignores_self_loops_and_null_endpoints(frame):
    assert (
        connected_components(frame("a BIGINT, b BIGINT", [(1, 1), (2, None)])).count()
        == 0
    )
