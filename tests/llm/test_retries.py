"""Test that each operator's output is unchanged when every task reading its synthetic input fails once."""

import pytest

from brookmill.llm import queries
from brookmill.llm.exact_dedup import find_exact_duplicates
from brookmill.llm.sharding import shard_documents
from brookmill.llm.simhash import find_near_duplicates
from tests.compare import assert_rows, rows_of
from tests.test_retries import inject_transient_failure

OPERATORS = {
    "exact_dedup": find_exact_duplicates,
    "simhash": find_near_duplicates,
    "sharding": lambda docs: shard_documents(docs, 4),
    "mixing": lambda docs: queries.plan_curriculum(docs).stream(),
    "packing": queries.pack_for_training,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_output_is_unchanged_by_task_retries(spark, name):
    docs = spark.range(90, numPartitions=2).selectExpr(
        "id AS doc_id",
        "'text number ' || id % 40 AS text",
        "IF(id % 3 = 0, 'a', 'b') AS source",
    )
    assert_rows(
        OPERATORS[name](inject_transient_failure(docs)), rows_of(OPERATORS[name](docs))
    )
