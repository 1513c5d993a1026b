"""Test each CLI command on a small synthetic dataset."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from brookmill.llm import cli
from brookmill.llm.segments import resolve_tokenizer_path
from tests.compare import assert_rows

SCHEMA = "doc_id BIGINT, text STRING, source STRING, url STRING, vec_id BIGINT, embedding ARRAY<INT>"
ROWS = [
    (1, "a b c", "web", "http://a.example/", 1, [1]),
    (2, "a b c", "web", "http://b.example/", 2, [2]),
    (3, "A B C", "books", None, 3, [3]),
]


@pytest.fixture
def dataset(frame, tmp_path):
    def write_dataset(name, schema, rows):
        frame(schema, rows).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_dataset


@pytest.fixture
def run(spark, dataset, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    input_path = dataset("input", SCHEMA, ROWS)
    output_path = str(tmp_path / "output")

    def run_command(name, *options):
        cli.main([name, input_path, output_path, *options])
        return spark.read.parquet(output_path)

    return run_command


def test_removes_duplicates_and_does_not_overwrite_output(run):
    deduplicated_df = run("drop-copies").select("doc_id")
    with pytest.raises(AnalysisException, match="already exists"):
        run("licenses")
    assert_rows(deduplicated_df, [(2,), (3,)])


def test_removes_near_duplicates(run):
    assert_rows(run("drop-near-copies", "--max-distance", "0").select("doc_id"), [(1,)])


def test_shard_command(run):
    assert_rows(
        run("shard", "--shards", "2").select("shard", "slot"), [(0, 0), (0, 1), (1, 0)]
    )


def test_tokens_command(run):
    assert_rows(
        run(
            "tokens", "--tokenizer", resolve_tokenizer_path("byte_bpe_50k.json")
        ).select("n_tokens"),
        [(3,)] * 3,
    )


def test_pack_command(run):
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    (row,) = run(
        "pack", "--tokenizer", tokenizer_path, "--end-id", "7", "--window", "14"
    ).collect()
    assert row.piece_offsets == [0, 4, 8] and np.frombuffer(row.ids, "<u4")[
        11:
    ].tolist() == [7, 7, 7]


@pytest.mark.parametrize(
    ("name", "option", "columns", "row", "result", "expected"),
    [
        (
            "search",
            "queries",
            "vec_id BIGINT, embedding ARRAY<INT>",
            (9, [2]),
            "score",
            [2, 4, 6],
        ),
        (
            "urls",
            "rules",
            "host STRING, path STRING, verdict STRING",
            ("example", "/", "block"),
            "verdict",
            ["block", "block", "allow"],
        ),
        (
            "licenses",
            "catalog",
            "license STRING, category STRING, text STRING",
            ("X", None, "a, b, c"),
            "licenses",
            ["X"] * 3,
        ),
        (
            "drop-toxic",
            "labels",
            "doc_id BIGINT, toxic INT",
            (1, 0),
            "doc_id",
            [1, 2, 3],
        ),
        (
            "mix",
            "schedules",
            "source STRING, weights ARRAY<DOUBLE>",
            ("books", [1.0]),
            "doc_id",
            [3, 3, 3],
        ),
    ],
)
def test_commands_with_auxiliary_dataset(
    run, dataset, name, option, columns, row, result, expected
):
    output_df = run(name, f"--{option}", dataset(option, columns, [row]))
    assert_rows(output_df.select(result), [(value,) for value in expected])
