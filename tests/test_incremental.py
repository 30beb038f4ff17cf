"""Incremental merges produce the same result regardless of batch boundaries or interruptions."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest

from almoner.expected import get_expected_sql
from almoner.plans.clients import sync
from almoner.plans.clients.jobs import client_data_sync
from almoner.plans.donors import running_metrics
from almoner.plans.donors.jobs import donor_metrics_upsert
from almoner.streaming import accounts, clients, gifts, stations
from almoner.streaming import jobs as streams
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.datasets import raw_table
from tests.faults import stopped_at

FAILURE_POINTS = [
    (client_data_sync, sync.CURRENT_TABLE),
    (donor_metrics_upsert, running_metrics.METRICS_TABLE),
    (streams.stream_donor_tiers, gifts.DONOR_TIERS_TABLE),
    (streams.stream_campaign_revenue, gifts.DAILY_REVENUE_TABLE),
    (streams.stream_response_conversions, gifts.CANDIDATES_TABLE),
    (streams.stream_account_file_ingest, accounts.LOG_TABLE),
    (streams.stream_client_totals, clients.RECORDS_TABLE),
    (streams.stream_station_latest, stations.BOARD_TABLE),
    (streams.stream_station_availability, stations.WINDOWS_TABLE),
]


@pytest.mark.parametrize(
    ("job", "table"), FAILURE_POINTS, ids=[table for _, table in FAILURE_POINTS]
)
def test_job_interrupted_in_second_batch_resumes_with_different_batch_count(
    spark, warehouse, messy_dir, job, table
):
    with stopped_at(table, occurrence=2):
        job(spark, messy_dir, warehouse, batches=4)
    assert_matches_sql(
        job(spark, messy_dir, warehouse, batches=1), get_expected_sql(job), messy_dir
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_donor_tiers, gifts.DONOR_TIERS_TABLE),
        (streams.stream_campaign_revenue, gifts.DAILY_REVENUE_TABLE),
    ],
)
def test_stream_state_is_correct_after_replaying_published_batch(
    spark, warehouse, messy_dir, job, table
):
    with stopped_at(table, once_published=True):
        job(spark, messy_dir, warehouse)
    assert_matches_sql(
        job(spark, messy_dir, warehouse), get_expected_sql(job), messy_dir
    )


@pytest.mark.parametrize(
    "job", [donor_metrics_upsert, streams.stream_response_conversions]
)
def test_compaction_between_batches_preserves_results(
    spark, messy_dir, monkeypatch, job
):
    monkeypatch.setattr("almoner.sources.warehouse.MAX_FOLDERS", 0)
    assert_matches_sql(
        job(spark, messy_dir, batches=2), get_expected_sql(job), messy_dir
    )


def test_stream_ingests_files_added_between_runs(spark, warehouse, messy_dir, tmp_path):
    job = streams.stream_campaign_revenue
    folder = tmp_path / "data" / "crm_opportunity.parquet"
    folder.mkdir(parents=True)
    for part_file in sorted(Path(messy_dir, folder.name).iterdir()):
        shutil.copy(part_file, folder)
        assert_matches_sql(
            job(spark, str(folder.parent), warehouse),
            get_expected_sql(job),
            str(folder.parent),
        )


def test_ingested_records_and_rejected_files_are_stored_once(
    spark, warehouse, messy_dir
):
    with stopped_at(accounts.LOG_TABLE):
        streams.stream_account_file_ingest(spark, messy_dir, warehouse)
    summary = streams.stream_account_file_ingest(spark, messy_dir, warehouse)
    for name, count_col in (
        (accounts.RECORDS_TABLE, "rows_loaded"),
        (accounts.QUARANTINE_TABLE, "files_rejected"),
    ):
        expected = summary.select("account_code", count_col).filter(f"{count_col} > 0")
        assert_rows_equal(
            warehouse.read(name).groupBy("account_code").count(), expected
        )


def test_merge_ignores_stale_changes_and_is_idempotent(spark, warehouse):
    def make_change(change_id, record_id, updated_day, synced_day, deleted=False):
        return (
            change_id,
            "north",
            record_id,
            deleted,
            datetime(2024, 1, updated_day),
            datetime(2024, 1, synced_day),
        )

    rows = [
        make_change(1, 10, updated_day=5, synced_day=6),
        make_change(2, 20, updated_day=5, synced_day=6, deleted=True),
        make_change(3, 30, updated_day=5, synced_day=6, deleted=True),
        make_change(4, None, updated_day=5, synced_day=6),
        make_change(5, 10, updated_day=1, synced_day=9),
        make_change(6, 20, updated_day=1, synced_day=9),
        make_change(7, 30, updated_day=8, synced_day=9),
    ]
    columns = "change_id client_code record_id is_deleted updated_at synced_at"
    changes = raw_table(spark, "client_records", columns, rows)
    for day in (6, 9, 6, 9):
        sync.merge_batch(
            warehouse, changes.filter(f"day(synced_at) = {day}"), batch=day
        )
    assert_rows_equal(
        sync.read_active_records(warehouse).select("record_id", "change_id"),
        [(10, 1), (30, 7)],
    )
    assert_rows_equal(warehouse.read(sync.QUARANTINE_TABLE).select("change_id"), [(4,)])
    assert spark.read.parquet(warehouse.folders(sync.CURRENT_TABLE)[-1]).count() == 1
