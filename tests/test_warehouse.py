"""Tests for atomic warehouse writes, batch tracking and retention of previous table versions."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from almoner import Warehouse
from almoner.session import run_concurrently
from almoner.sources import warehouse as warehouse_module
from almoner.sources.scratch import materialize, scratch_path
from tests.comparison import assert_rows_equal
from tests.datasets import table
from tests.faults import INJECTED_FAILURE_MESSAGE, failing


@pytest.fixture
def rows(spark):
    return lambda *values: table(spark, "code string, value int", values)


def test_replace_overwrites_rows_and_schema_without_affecting_earlier_reads(
    spark, warehouse, rows
):
    snapshot_df = warehouse.replace("sales.totals", rows(("a", 1)))
    warehouse.replace("sales.totals", table(spark, "`other.name` string", [("x",)]))
    assert warehouse.read("sales.totals").columns == ["other.name"]
    assert_rows_equal(snapshot_df, [("a", 1)])
    assert len(warehouse.unused_folders("sales.totals")) == 1


def test_failed_write_leaves_table_unchanged(warehouse, rows):
    warehouse.replace("totals", rows(("a", 1)))
    for write in (warehouse.replace, warehouse.append):
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
            write("totals", failing(rows(("b", 2))))
    assert_rows_equal(warehouse.read("totals"), [("a", 1)])


def test_publish_rejects_conflicting_staged_write(warehouse, rows):
    first_write = warehouse.stage("totals", rows(("a", 1)))
    second_write = warehouse.stage("totals", rows(("b", 2)))
    assert not warehouse.exists("totals")
    warehouse.publish(first_write)
    with pytest.raises(FileExistsError):
        warehouse.publish(second_write)
    assert_rows_equal(warehouse.read("totals"), [("a", 1)])


def test_append_is_idempotent_per_batch_id(warehouse, rows):
    for batch_id in (0, 1, 1, 0):
        warehouse.append("log", rows(("a", batch_id)), batch_id)
    assert_rows_equal(warehouse.read("log"), [("a", 0), ("a", 1)])


def test_concurrent_appends_are_all_committed(spark, warehouse, rows):
    run_concurrently(
        spark,
        *(
            partial(warehouse.append, "log", rows(("a", writer_id)))
            for writer_id in range(6)
        )
    )
    assert_rows_equal(
        warehouse.read("log"), [("a", writer_id) for writer_id in range(6)]
    )


def test_append_rejects_schema_mismatch(warehouse, rows):
    warehouse.append("log", rows(("a", 1)))
    with pytest.raises(ValueError, match="differ"):
        warehouse.append("log", rows(("a", 1)).drop("value"))


def test_upserts_replace_by_key_and_are_compacted(warehouse, rows, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_FOLDERS", 2)
    for batch_id, updates_df in enumerate(
        [rows(("a", 1), ("b", 1)), rows(("a", 2)), rows(("c", 3)), rows(("b", None))]
    ):
        warehouse.upsert("state", updates_df, ["code"], batch_id)
    assert_rows_equal(warehouse.read("state"), [("a", 2), ("b", None), ("c", 3)])
    assert len(warehouse.folders("state")) == 2
    assert warehouse.last_batch("state") == 3


def test_replace_preserves_string_partition_values_and_empty_table_columns(
    warehouse, rows
):
    expected = [("007", 1), ("a/b=c", 2)]
    assert_rows_equal(
        warehouse.replace("split", rows(*expected), partition_by=["code"]), expected
    )
    assert warehouse.replace("split", rows(), partition_by=["code"]).columns == [
        "code",
        "value",
    ]


def test_table_name_does_not_allow_path_traversal(warehouse, rows):
    warehouse.replace("prospects.account_../../*_raw", rows(("a", 1)))
    (folder,) = warehouse.folders("prospects.account_../../*_raw")
    assert (
        Path(urlsplit(folder).path)
        .resolve()
        .is_relative_to(urlsplit(warehouse.root).path)
    )
    assert warehouse.read("prospects.account_../../*_raw").count() == 1


def test_glob_characters_in_warehouse_path_are_treated_literally(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path / "kept [2024]"))
    for value in (1, 2):
        warehouse.append("log", rows(("a", value)))
    assert_rows_equal(warehouse.read("log"), [("a", 1), ("a", 2)])


def test_catalog_stays_in_sync_with_writes(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path), catalog=True)
    warehouse.upsert("shop.stock", rows(("a", 1), ("b", 1)), ["code"])
    warehouse.upsert("shop.stock", rows(("a", 2)), ["code"])
    assert_rows_equal(spark.sql("SELECT * FROM shop.stock"), [("a", 2), ("b", 1)])
    warehouse.replace("shop.stock", rows())
    assert spark.table("shop.stock").isEmpty()


def test_reading_missing_table_raises_lookup_error(warehouse):
    with pytest.raises(LookupError, match="nothing"):
        warehouse.read("nothing")


def test_materialize_writes_to_shared_checkpoint_dir(spark, rows):
    (path,) = materialize(rows(("a", 1))).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session_stub = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(session_stub, "step")
