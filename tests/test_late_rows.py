"""Stateful jobs process every row exactly once, including late arrivals, and their workload stays bounded over time."""

import os
import re
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from almoner.operators.incremental import filter_new_rows
from almoner.plans.clients import sync
from almoner.plans.clients.jobs import client_data_sync
from almoner.plans.donors.jobs import donor_metrics_upsert
from almoner.sources.arrivals import SourceRewritten
from almoner.sources.scratch import checkpoint_root
from almoner.streaming import accounts
from almoner.streaming.jobs import stream_account_file_ingest, stream_donor_tiers
from almoner.streaming.merges import TimedMerge
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.datasets import raw_table, write_tables

FIRST_GIFT = ("g1", "ann", "spring", 10, "2024-06-01", True, "2024-06-01T00:00:00")
LATE_GIFTS = [
    FIRST_GIFT,
    ("g2", "ann", "autumn", 100, "2019-01-01", True, "2019-01-02T00:00:00"),
    ("g3", "ann", "spring", 1000, "2024-03-01", True, None),
]


def gifts(spark, rows):
    return raw_table(
        spark,
        "crm_opportunity",
        "id contactid campaignid amount closedate iswon createddate",
        rows,
    )


def changes(spark, rows):
    return raw_table(
        spark, "client_records", "change_id client_code record_id synced_at", rows
    )


def write_single_file(spark, folder, rows):
    pq.write_table(gifts(spark, rows).toArrow(), folder / "crm_opportunity.parquet")
    return str(folder)


@pytest.mark.parametrize("single_file", [False, True], ids=["folder", "single file"])
def test_upsert_includes_gifts_with_older_equal_and_null_timestamps(
    spark, warehouse, tmp_path, single_file
):
    all_rows = []
    for rows in ([FIRST_GIFT], LATE_GIFTS):
        all_rows += rows
        if single_file:
            write_single_file(spark, tmp_path, all_rows)
        else:
            write_tables(tmp_path, crm_opportunity=gifts(spark, rows))
        donor_metrics_upsert(spark, str(tmp_path), warehouse)
    expected = [("ann", 1120, 4, date(2019, 1, 1), date(2024, 6, 1), 280.0, 2)]
    assert_rows_equal(donor_metrics_upsert(spark, str(tmp_path), warehouse), expected)


def test_changes_at_or_before_latest_timestamp_are_merged(spark, warehouse, tmp_path):
    noon = "2024-01-01T12:00:00"
    morning = "2024-01-01T08:00:00"
    for rows in (
        [(1, "n", 10, noon), (2, "n", None, noon)],
        [(3, "n", 20, noon), (4, "n", 30, morning)],
    ):
        active = client_data_sync(
            spark,
            write_tables(tmp_path, client_records=changes(spark, rows)),
            warehouse,
            2,
        )
    assert_rows_equal(active.select("record_id"), [(10,), (20,), (30,)])
    assert warehouse.read(sync.QUARANTINE_TABLE).count() == 1

    changes(spark, [(5, "n", 40, noon)]).write.parquet(
        str(tmp_path / "client_records.parquet"), mode="overwrite"
    )
    with pytest.raises(SourceRewritten):
        client_data_sync(spark, str(tmp_path), warehouse)


def test_single_file_stream_ingests_appended_rows_and_raises_on_removed_rows(
    spark, warehouse, tmp_path
):
    for rows, total in (([FIRST_GIFT], 10), ([FIRST_GIFT, *LATE_GIFTS], 1120)):
        tiers = stream_donor_tiers(
            spark, write_single_file(spark, tmp_path, rows), warehouse, batches=1
        )
        assert_rows_equal(tiers.select("lifetime_giving_amount"), [(total,)])
    with pytest.raises(SourceRewritten):
        stream_donor_tiers(
            spark, write_single_file(spark, tmp_path, LATE_GIFTS), warehouse
        )


def test_small_batch_is_broadcast_to_filter_stored_rows_before_shuffle(
    spark, warehouse
):
    stored = changes(spark, [(i, "n", i, None) for i in range(500)])
    for batch_id in (1, 2):
        sync.merge_batch(warehouse, stored, batch_id)
    incoming = changes(spark, [(999, "n", 7, None)])
    semi_join_pattern = r"BroadcastHashJoin .*LeftSemi.*\n(.*- (Filter|Project).*\n)*.*FileScan.*\(2 paths\)"

    plan = get_physical_plan(
        sync.get_record_updates(warehouse, sync.CURRENT_TABLE, incoming)
    )
    assert re.search(
        semi_join_pattern, plan.partition("Window")[2].partition("Exchange")[2]
    )
    plan = get_physical_plan(
        filter_new_rows(incoming, warehouse.read(sync.QUARANTINE_TABLE), ["change_id"])
    )
    assert re.search(semi_join_pattern, plan)


def test_long_running_stream_cleans_up_scratch_data_and_compacts_tables(
    spark, warehouse, tiny_dir, monkeypatch
):
    monkeypatch.setattr("almoner.sources.warehouse.MAX_FOLDERS", 2)
    scratch_dirs_before = set(Path(checkpoint_root(spark)).glob("step-*"))
    summary = stream_account_file_ingest(spark, tiny_dir, warehouse, batches=6)
    assert set(Path(checkpoint_root(spark)).glob("step-*")) == scratch_dirs_before
    for name in (accounts.RECORDS_TABLE, accounts.QUARANTINE_TABLE, accounts.LOG_TABLE):
        assert warehouse.last_batch(name) >= 5 and len(warehouse.folders(name)) <= 2
    assert warehouse.read(accounts.RECORDS_TABLE).count() == sum(
        row.rows_loaded for row in summary.collect()
    )


def test_compaction_keeps_latest_row_per_key_and_bounds_folder_count(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("almoner.sources.warehouse.MAX_FOLDERS", 3)
    folder_counts = []
    for batch in range(7):
        warehouse.upsert(
            "totals",
            spark.range(batch, 7, numPartitions=1).selectExpr(
                "id", f"{batch} AS batch"
            ),
            ["id"],
        )
        folder_counts.append(len(warehouse.folders("totals")))
    assert folder_counts == [1, 2, 3, 1, 2, 3, 1]
    assert_rows_equal(warehouse.read("totals"), [(i, i) for i in range(7)])


def test_batches_are_ordered_by_row_timestamp_not_file_mtime(
    spark, warehouse, tmp_path
):
    folder = tmp_path / "client_records.parquet"
    merged_batches = []

    def record_batch(target, batch_df, batch_id):
        merged_batches.append(sorted(row.change_id for row in batch_df.collect()))
        target.append("seen", batch_df, batch_id)

    merge = TimedMerge(warehouse, ["seen"], record_batch, "synced_at", batches=3)
    folder.mkdir()
    merge.catch_up(str(tmp_path), "client_records")
    for days in ([9, 2], [1, 5, 8]):
        write_tables(
            tmp_path,
            client_records=changes(
                spark, [(day, "n", 1, datetime(2024, 1, day)) for day in days]
            ),
        )
    merge.catch_up(str(tmp_path), "client_records")
    existing_files = set(folder.iterdir())
    write_tables(tmp_path, client_records=changes(spark, [(0, "n", 1, None)]))
    for new_file in set(folder.iterdir()) - existing_files:
        os.utime(new_file, (1, 1))
    merge.catch_up(str(tmp_path), "client_records")
    assert merged_batches == [[], [1, 2], [5], [8, 9], [0]]


def test_merge_into_existing_table_raises_if_checkpoint_is_missing(
    spark, warehouse, tiny_dir
):
    sync.merge_batch(warehouse, changes(spark, [(1, "n", 10, None)]), batch=0)
    with pytest.raises(RuntimeError, match="is missing"):
        client_data_sync(spark, tiny_dir, warehouse)
