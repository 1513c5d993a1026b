import random

import numpy as np
import pytest

from brookmill.llm.simhash import (
    SimHash,
    _partition_into_cells,
    drop_near_duplicates,
    group_fingerprints,
    find_candidate_pairs,
)
from tests.compare import assert_rows
from tests.llm.brute_force import find_connected_components, compute_simhash


def signed(fingerprint):
    return fingerprint - (fingerprint >> 63 << 64)


def generate_clustered_fingerprints():
    """Generate singletons, a dense cluster, a chain with distant endpoints, exact duplicates and neighbours of zero."""
    rng = random.Random(1)

    def flip_random_bits(fingerprint, num_bits):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randrange(7)) for _ in range(400)
    ]
    fingerprints.append(rng.getrandbits(64))
    for step in range(30):
        fingerprints.append(flip_random_bits(fingerprints[-1], 4 if step == 20 else 3))
    fingerprints += [fingerprints[1]] * 200 + [0, 7, 15 << 60]
    return dict(zip(rng.sample(range(-5_000, 5_000), len(fingerprints)), fingerprints))


TEXTS = [
    "",
    " \t\n",
    "A",
    "a b",
    "É b c\x1cd  e\x0bF",
    "x y z w",
    "a b c " * 40_000 + "d",
]


@pytest.mark.parametrize("text", TEXTS, ids=range(len(TEXTS)))
def test_fingerprint_matches_reference_implementation(text):
    assert SimHash().fingerprint(text.encode()) == signed(compute_simhash(text))


@pytest.mark.parametrize(
    "simhash",
    [
        SimHash(),
        SimHash(table_rows=100, pivots=1),
        SimHash(max_distance=5, table_rows=400),
    ],
)
def test_components_match_brute_force_regardless_of_partitioning(frame, simhash):
    fingerprints = generate_clustered_fingerprints()
    fingerprints_df = frame(
        "doc_id BIGINT, fingerprint BIGINT",
        [(doc_id, signed(value)) for doc_id, value in fingerprints.items()],
    )
    expected = find_connected_components(fingerprints, simhash.max_distance)
    assert_rows(
        group_fingerprints(fingerprints_df, simhash).select("doc_id", "component_id"),
        expected.items(),
    )


def test_dense_cluster_is_split_into_cells_within_row_limit(frame, as_if_large):
    distinct_fingerprints = map(signed, set(generate_clustered_fingerprints().values()))
    nodes_df = frame(
        "node BIGINT, fingerprint BIGINT", list(enumerate(distinct_fingerprints))
    )
    assert (
        _partition_into_cells(nodes_df, SimHash(table_rows=100))
        .groupBy("cell")
        .count()
        .filter("count > 100")
        .count()
        == 0
    )


def test_pivots_prune_nearly_all_distant_pairs():
    fingerprints = np.random.default_rng(5).integers(0, 2**64, 2_000, np.uint64)
    assert sum(map(len, find_candidate_pairs(fingerprints, SimHash()))) < 20


def test_deduplication_keeps_smallest_id_per_component(frame):
    text = " ".join(f"w{i}" for i in range(5_000))
    rows = [
        (5, text),
        (3, text.upper() + " more"),
        *[(9, "other")] * 2,
        (7, None),
        (8, " "),
        (None, "no id"),
    ]
    docs = frame(
        "doc_id INT, text STRING, component_id STRING", [(*row, "x") for row in rows]
    )
    assert_rows(drop_near_duplicates(docs).drop("text"), [(3, "x"), (7, "x"), (9, "x")])
