"""Tests for streaming from folders on disk. The hand-written files are synthetic, and some are deliberately corrupt."""

import os

import pytest

from almoner import Warehouse
from almoner.session import session_settings
from almoner.sources.drop_folder import MAX_LENGTH_SETTING, DropFolder
from almoner.sources.tables import source_scan
from almoner.streaming import accounts
from almoner.streaming.jobs import (
    stream_account_file_ingest,
    stream_station_availability,
    stream_station_latest,
)
from almoner.streaming.runner import run_available_now
from tests.comparison import assert_rows_equal
from tests.datasets import write_folder
from tests.faults import make_unreadable, stopped_at
from tests.test_feed_folder import document, make_report


def ingest(warehouse, folder, max_files=100):
    drop_folder = DropFolder(warehouse.spark, str(folder))
    run_available_now(
        warehouse.spark,
        accounts.folder_ingest_writer(warehouse, drop_folder, ["AA", "BB"], max_files),
    )
    return warehouse.read(accounts.LOG_TABLE)


def test_folder_ingest_matches_table_ingest(spark, warehouse, messy_dir, messy_folder):
    table_warehouse = Warehouse.scratch(spark)
    summary_exprs = (
        "account_code",
        "files_loaded",
        "files_rejected + files_skipped",
        "rows_loaded",
    )
    expected = stream_account_file_ingest(
        spark, messy_dir, table_warehouse, batches=1
    ).selectExpr(*summary_exprs)
    summary = stream_account_file_ingest(
        spark, messy_dir, warehouse, drop_folder=messy_folder
    )
    assert_rows_equal(summary.selectExpr(*summary_exprs), expected)
    assert_rows_equal(
        warehouse.read(accounts.RECORDS_TABLE),
        table_warehouse.read(accounts.RECORDS_TABLE),
    )


def test_each_file_is_logged_exactly_once_across_restarts(warehouse, tmp_path):
    folder = tmp_path / "drop [1]"
    contents = {
        "1~account_AA.csv": "id\n1\n",
        "a b/2~account_AA_%2B*.csv": "id\n2\n",
        "3~account_AA_empty.csv": "",
        "4~account_BB.csv": 'id\n"3\n',
        "5~account_BB.csv.gz": b"\x1f\x8b",
        "6~account_ZZ.csv": "id\n4\n",
    }
    write_folder(folder, contents)
    make_unreadable(folder / "6~account_ZZ.csv")
    with stopped_at(accounts.LOG_TABLE, occurrence=2):
        ingest(warehouse, folder, max_files=3)
    logged = [
        (1, "loaded"),
        (2, "loaded"),
        (3, "loaded"),
        (4, "rejected"),
        (5, "rejected"),
    ]
    assert_rows_equal(ingest(warehouse, folder).select("file_id", "outcome"), logged)

    write_folder(folder, {"7~account_AA_empty.csv": ""})
    logged.append((7, "skipped"))
    assert_rows_equal(ingest(warehouse, folder).select("file_id", "outcome"), logged)

    write_folder(
        folder, {"8~account_BB.csv": 'id\n"3\n', "9~account_BB.csv": "id\n3\n"}
    )
    os.utime(folder / "9~account_BB.csv", (0, 1_000_000_000))
    assert_rows_equal(
        ingest(warehouse, folder).select("file_id", "outcome"),
        [*logged, (8, "rejected"), (9, "loaded")],
    )
    records = warehouse.read(accounts.RECORDS_TABLE).selectExpr(
        "account_code", "fields[0]"
    )
    assert_rows_equal(records, [("AA", "1"), ("AA", "2"), ("BB", "3")])
    assert_rows_equal(
        warehouse.read(accounts.QUARANTINE_TABLE).select("file_id"), [(4,), (5,), (8,)]
    )


def test_split_files_are_deduplicated_and_rejected_if_any_split_is_malformed(
    warehouse, tmp_path, in_blocks
):
    lines = [f'{row_id},"one\ntwo"\n' for row_id in range(500)]
    text = "id,note\n" + "".join(lines)
    folder = tmp_path / "drop"
    ingest(warehouse, write_folder(folder, {"1~account_AA.csv": text}))
    in_blocks(1000)
    variants = [
        text,
        "id,note\n" + "".join(lines[::-1]),
        text.replace("note", "memo"),
        text + "too,many,fields\n",
    ]
    write_folder(
        folder,
        {f"{file_id}~account_AA.csv": text for file_id, text in enumerate(variants, 2)},
    )
    outcomes = ["loaded", "skipped", "loaded", "loaded", "rejected"]
    assert_rows_equal(
        ingest(warehouse, folder).select("file_id", "outcome"),
        list(enumerate(outcomes, 1)),
    )
    ids = {1: range(500), 3: range(499, -1, -1), 4: range(500)}
    expected = [
        (file_id, row_no, str(row_id))
        for file_id in ids
        for row_no, row_id in enumerate(ids[file_id], 1)
    ]
    assert_rows_equal(
        warehouse.read(accounts.RECORDS_TABLE).selectExpr(
            "file_id", "record_no", "fields[0]"
        ),
        expected,
    )


@pytest.mark.parametrize("job", [stream_station_latest, stream_station_availability])
def test_documents_streamed_over_two_runs_match_table_source(
    spark, warehouse, messy_dir, tmp_path, job
):
    feed = source_scan(spark, messy_dir, "station_feed").collect()
    for rows in (feed[::2], feed[1::2]):
        contents = {
            f"{row.fetch_id}~{row.object_name}.json": row.body or "" for row in rows
        }
        result = job(
            spark, f"documents:{write_folder(tmp_path / 'saved', contents)}", warehouse
        )
    assert_rows_equal(result, job(spark, messy_dir, batches=1))


def test_station_latest_skips_oversized_documents_and_does_not_open_other_feeds(
    spark, warehouse, tmp_path
):
    contents = {
        "area=north/1~station_status.json": document(make_report("s", 0, 1)),
        "2~station_status.json": document(make_report("s", 9, 2)) + " " * 1000,
        "3~station_information.json": document(),
    }
    folder = write_folder(tmp_path / "saved", contents)
    make_unreadable(tmp_path / "saved/3~station_information.json")
    with session_settings(spark, {MAX_LENGTH_SETTING: "1000"}):
        latest_status = stream_station_latest(spark, f"documents:{folder}", warehouse)
    assert_rows_equal(latest_status.select("station_id", "fetch_id"), [("s", 1)])
