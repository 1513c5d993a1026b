from unittest.mock import Mock

import pytest
from pyspark.sql.types import LongType, StructField, StructType

from brookmill.schemas import (
    to_struct_type,
    fields_to_ddl,
    conform_to_schema,
    merge_schemas,
)
from brookmill.session import (
    checkpoint,
    materialize_with_count,
    run_concurrently,
    new_scratch_path,
    get_shared_folder,
)
from brookmill.sqltext import literal, quote
from brookmill.storage import NumberedRecords, Storage
from tests.compare import assert_rows
from tests.helpers import land_files, local_path


@pytest.mark.parametrize(
    "text",
    [
        "it's",
        'a "b"',
        "back\\slash\\",
        "${spark.app.name}",
        "line\nfeed",
        "`tick`",
        "é🙂",
    ],
)
def test_string_literal_round_trips_through_sql(spark, text):
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text


def test_quoted_identifier_round_trips_through_sql(spark):
    assert spark.range(1).selectExpr(f"id AS {quote('a.b `c`')}").columns == ["a.b `c`"]


def test_to_struct_type_accepts_ddl_or_struct_type(spark):
    assert to_struct_type("id BIGINT") == to_struct_type(
        StructType([StructField("id", LongType())])
    )


def test_merge_schemas_adds_fields_recursively_and_preserves_types(spark):
    existing = to_struct_type("id INT, items ARRAY<STRUCT<a: INT>>")
    incoming = to_struct_type(
        "ID STRING, items ARRAY<STRUCT<b: STRING, a: DOUBLE>>, note STRING"
    )
    expected = to_struct_type(
        "id INT, items ARRAY<STRUCT<a: INT, b: STRING>>, note STRING"
    )
    assert fields_to_ddl(merge_schemas(existing, incoming)) == fields_to_ddl(expected)


def test_conform_to_schema_casts_reorders_and_fills_missing_columns(frame):
    df = frame(
        "items ARRAY<STRUCT<b: INT, a: INT>>, id STRING, other INT",
        [([{"b": 2, "a": 1}, None], "7", 0), (None, "x", 0)],
    )
    target_schema = "id BIGINT, items ARRAY<STRUCT<a: BIGINT, b: BIGINT>>, note STRING"
    assert_rows(
        conform_to_schema(df, target_schema),
        [(7, [(1, 2), None], None), (None, None, None)],
    )
    assert conform_to_schema(df, target_schema, keep_others=True).columns == [
        "id",
        "items",
        "note",
        "other",
    ]


def test_lineage_truncation_uses_shared_folder(spark):
    shared_dir = local_path(get_shared_folder(spark))
    df, count = materialize_with_count(spark.range(5))
    assert count == checkpoint(df).count() == 5
    assert all(
        local_path(path).is_relative_to(shared_dir)
        for path in [*df.inputFiles(), new_scratch_path(spark, "any")]
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert get_shared_folder(cluster_session) == "hdfs:///shared"
    cluster_session.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_storage_removes_only_managed_folders(spark, tmp_path):
    storage = Storage(spark, land_files(tmp_path, {"theirs/keep.txt": "x"}))
    managed_dir = storage.new_folder(storage.root, "mine")
    storage.create_text(f"{managed_dir}/note", "é")
    assert storage.read_text(f"{managed_dir}/note") == "é"
    for unmanaged_dir in (
        f"{storage.root}/theirs",
        storage.root,
        f"{managed_dir}/..",
        f"{managed_dir}/../theirs",
    ):
        with pytest.raises(PermissionError):
            storage.remove_own(unmanaged_dir)
    storage.remove_own(managed_dir)
    assert (
        not local_path(managed_dir).exists() and (tmp_path / "theirs/keep.txt").exists()
    )


def test_sequential_record_store_counts_records_and_rejects_overwrites(spark, tmp_path):
    store = NumberedRecords(Storage(spark, str(tmp_path)), str(tmp_path / "log"))
    for i in range(12):
        assert store.count() == store.count(at_least=i // 2) == i
        store.write(i, {"n": i})
    with pytest.raises(FileExistsError):
        store.write(3, {"n": -1})
    assert store.read(3) == {"n": 3}
