"""Fixtures for the sample, edge-case and empty corpora. The edge-case rows are synthetic."""

from pathlib import Path

import duckdb
import pytest

from tests.helpers import write_parquet

# Extra columns added to every table. Their names collide with the operators' internal columns.
CONFLICTING_COLUMNS = "size STRING, Shard STRING, score STRING, position STRING, toxicity STRING, row STRING, `a.b c` STRING"
TABLE_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "pages": "page_id BIGINT, url STRING",
    "labels": "doc_id BIGINT, toxic INT",
}
LONG_TEXT = " ".join(f"word{i * i % 5003}" for i in range(40_000))
_TEXTS = [
    None,
    "",
    " \n",
    "one",
    "One",
    *["a copy, of a text."] * 3,
    "é🙂 x<|endoftext|>\x00",
    LONG_TEXT,
    LONG_TEXT,
]
_VECTORS = [
    [0.5, -0.25],
    None,
    [],
    [1.0, None],
    [float("nan"), 0.0],
    [float("inf")],
    [1.0],
    *[[0.5, -0.25]] * 16,
]
_URLS = [
    None,
    "",
    "no scheme",
    "://",
    "HTTP://A.Example.NET/en/x",
    "http://example.net",
    *["http://É.net/?q=://"] * 2,
]
EDGE_CASE_ROWS = {
    "documents": [
        (2**40 * (n - 1), text, None, [None, "", "a"][n % 3], None)
        for n, text in enumerate(_TEXTS)
    ],
    "embeddings": list(enumerate(_VECTORS)),
    "pages": list(enumerate(_URLS)),
    "labels": [(0, 1), (2**40, None), (2**41, 0), (-(2**40), 0), (77, 1)],
}


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus_dir(request, spark, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    data_dir = tmp_path_factory.mktemp("corpus")
    for table_name, schema in TABLE_SCHEMAS.items():
        rows = [
            (*row, *"xxxxxxx")
            for row in EDGE_CASE_ROWS[table_name]
            if request.param == "odd"
        ]
        write_parquet(
            data_dir / f"{table_name}.parquet", f"{schema}, {CONFLICTING_COLUMNS}", rows
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return an in-process DuckDB connection with a view for each corpus table."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        path = Path(corpus_dir, f"{table_name}.parquet")
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


@pytest.fixture(scope="session")
def texts(corpus):
    """Map each document ID to its text, replacing nulls with empty strings."""
    return dict(
        corpus.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    )
