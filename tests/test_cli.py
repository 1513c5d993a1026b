import pytest

from brookmill import cli
from tests.compare import assert_rows
from tests.helpers import land_files


@pytest.fixture
def run(reopen, spark, capsys, monkeypatch):
    """Yield a function that runs a CLI command as if in a new process and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        warehouse = reopen()
        cli.main(
            ["--warehouse", warehouse.root, "--database", warehouse.database, *args]
        )
        return capsys.readouterr().out

    yield run_command
    spark.catalog.setCurrentDatabase("default")


def test_load_and_maintenance_commands(run, tmp_path):
    input_dir = land_files(tmp_path / "in", {"a.csv": "id;n\n1;2\n3;x\n"})
    load_args = (
        "load",
        "sales",
        input_dir,
        "--format",
        "csv",
        "--delimiter",
        ";",
        "--schema",
        "id INT, n INT",
    )
    assert "2 rows from 1 files" in run(*load_args)
    assert "0 rows from 0 files" in run(*load_args)
    assert "Rewrote 2 rows" in run("optimize", "sales", "--cluster-by", "id", "n")
    assert "OPTIMIZE" in run("history", "sales") and "source_file" in run(
        "describe", "sales"
    )
    for hours, is_listed in (("168", False), ("0", True)):
        assert "retained" in run("expire", "--retain-hours", hours)
        assert (
            "/v000001_" in run("sql", "FROM expired_files_left SELECT *")
        ) == is_listed


def test_ingests_applies_and_queries_change_feed(run, tmp_path):
    changes = '{"id": 1, "town": "Ayr", "seq": 2}\n{"id": 1, "town": "Old", "seq": 1}\n{"id": 2, "seq": 1}\n'
    run(
        "ingest",
        "feed",
        land_files(tmp_path / "in", {"1.json": changes}),
        "--format",
        "json",
    )
    run(
        "apply-changes",
        "people",
        "feed",
        "--keys",
        "id",
        "--sequence",
        "seq",
        "--delete-when",
        "town IS NULL",
    )
    output = run(
        "sql",
        "SELECT collect_list(town) FROM people WHERE id >= :least",
        "--parameter",
        "least=1",
    )
    assert "[Ayr]" in output


def test_merge_creates_and_then_updates(run, reopen, tmp_path):
    for day, line in enumerate(['{"id": 1, "n": 1}', '{"id": 1, "n": 2}']):
        output = run(
            "merge",
            "levels",
            land_files(tmp_path / str(day), {"a.json": line}),
            "--format",
            "json",
            "--keys",
            "id",
        )
    assert "Inserted 0 rows and updated 1" in output and "Rewrote 1 rows" in run(
        "optimize", "levels"
    )
    assert_rows(reopen().open("levels").read(), [(1, 2)])


def test_bookstore_refresh_logs_its_writes(run, tmp_path, caplog):
    output = run(
        "bookstore",
        land_files(tmp_path / "landing", {"orders/1.json": '{"order_id": 1}'}),
    )
    assert "orders_cleaned|        1" in output
    assert "orders_cleaned: version 1, APPEND, 1 rows inserted" in caplog.text


def test_missing_table_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="no table absent"):
        run("history", "absent")
