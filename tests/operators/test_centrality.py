import pytest

from brookmill.operators import centrality
from brookmill.operators.cooccurrence import Baskets
from brookmill.session import checkpoint
from tests.helpers import measure_shuffle_row_counts


def test_page_rank_iteration_shuffles_far_fewer_rows_than_edge_count(
    spark, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", 64)
    baskets = Baskets(
        spark.range(4_000).selectExpr(
            "id DIV 20 AS basket", "pmod(hash(id), 500) AS item"
        )
    ).store()
    shuffle_row_counts = []

    def record_shuffles_and_checkpoint(df):
        shuffle_row_counts.extend(measure_shuffle_row_counts(df))
        return checkpoint(df)

    monkeypatch.setattr(centrality, "checkpoint", record_shuffles_and_checkpoint)
    scores = centrality.page_rank(baskets, iterations=1)
    assert 0 < sum(shuffle_row_counts) < baskets.pairs.count() / 4
    assert scores.selectExpr("sum(score)").first()[0] == pytest.approx(1)
