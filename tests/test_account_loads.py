"""Tests for account loads, the load log, restarts and the client export. Files are synthetic, some deliberately corrupt."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest

from almoner import Warehouse
from almoner.expected import load_sql
from almoner.plans.accounts.jobs import account_load_log
from almoner.plans.accounts.loading import (
    LOAD_LOG_TABLE,
    RAW_TABLE,
    AccountLoad,
    load_accounts,
)
from almoner.plans.accounts.roster import Account
from almoner.plans.clients import imports
from almoner.plans.clients.jobs import client_imports_run
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.datasets import landed_files
from tests.faults import failing, stopped_at

FILES = {
    "account_AA_1.csv": 'id,name,zip\n001,"Doe, Jo",02134\n002,NA,\n',
    "account_AA_2.csv": "zip,opt.in,id\n00501,Y,003\n",
    "account_AA_3.csv": "",
    "account_BB.csv": "ID,zip,zip\n9,1,2\n",
    "account_CC.csv": "id\n",
    "notes.txt": 'anything, "even this',
}
CODES = ["AA", "BB", "CC"]
ACCOUNTS = [
    Account("AA", "north", True),
    Account("BB", "south", True),
    Account("CC", "west", True),
]


@pytest.fixture
def files(spark):
    return landed_files(spark, FILES)


def statuses_by_account(outcomes):
    return {outcome.account_code: outcome.status for outcome in outcomes}


def test_loads_one_string_table_per_account_aligned_by_column_name(warehouse, files):
    load_accounts(warehouse, files, CODES)
    aa_df = warehouse.read("prospects.account_AA_raw_stg")
    assert aa_df.dtypes == [
        (name, "string")
        for name in ("_file_id", "_record_no", "id", "zip", "name", "opt.in")
    ]
    assert_rows_equal(
        aa_df,
        [
            ("1", "1", "001", "02134", "Doe, Jo", None),
            ("1", "2", "002", None, "NA", None),
            ("2", "1", "003", "00501", None, "Y"),
        ],
    )
    bb_row = warehouse.read(RAW_TABLE % "BB").first()
    assert bb_row.asDict() == {
        "_file_id": "4",
        "_record_no": "1",
        "ID": "9",
        "zip": "1",
        "zip__2": "2",
    }
    assert warehouse.read(RAW_TABLE % "CC").isEmpty()
    assert_rows_equal(
        warehouse.read("ingestion_logs.account_file_loads").select(
            "account_code", "file_id", "row_count"
        ),
        [("AA", 1, 2), ("AA", 2, 1), ("AA", 3, 0), ("BB", 4, 1), ("CC", 5, 0)],
    )


def test_reload_keeps_tables_of_failed_or_fileless_accounts_and_appends_to_log(
    spark, warehouse, files
):
    load_accounts(warehouse, files, CODES, "first")
    new_files_df = landed_files(
        spark, {"account_AA.csv": "id\n1,2\n", "account_CC.csv": "other\nx\n"}
    )
    outcomes = load_accounts(warehouse, new_files_df, CODES, "second")
    assert statuses_by_account(outcomes) == {
        "AA": "failed",
        "BB": "no_files",
        "CC": "loaded",
    }
    assert [warehouse.read(RAW_TABLE % code).count() for code in CODES] == [3, 1, 1]
    assert warehouse.read(RAW_TABLE % "CC").columns == [
        "_file_id",
        "_record_no",
        "other",
    ]
    assert_rows_equal(
        warehouse.read(LOAD_LOG_TABLE).groupBy("load_id").count(),
        [("first", 5), ("second", 1)],
    )


def test_write_failure_does_not_block_other_accounts(warehouse, files, monkeypatch):
    original_replace = Warehouse.replace

    def replace_with_failure(self, name, rows, **layout):
        return original_replace(
            self, name, failing(rows) if name == RAW_TABLE % "AA" else rows, **layout
        )

    monkeypatch.setattr(Warehouse, "replace", replace_with_failure)
    assert statuses_by_account(load_accounts(warehouse, files, CODES)) == {
        "AA": "failed",
        "BB": "loaded",
        "CC": "loaded",
    }
    assert not warehouse.exists(RAW_TABLE % "AA")
    assert_rows_equal(
        warehouse.read(LOAD_LOG_TABLE).select("account_code"), [("BB",), ("CC",)]
    )


@pytest.mark.parametrize("table", [RAW_TABLE % "BB", LOAD_LOG_TABLE])
def test_restart_resumes_from_persisted_state_and_is_idempotent(
    spark, warehouse, files, table
):
    with stopped_at(table):
        load_accounts(warehouse, files, CODES, "nightly")
    assert not warehouse.exists(table)
    for _ in range(2):
        resumed_load = AccountLoad(Warehouse(spark, warehouse.root), "nightly")
        resumed_load.finish()
    assert_rows_equal(
        resumed_load.reconcile(), [("AA", 3, 3, 3), ("BB", 1, 1, 1), ("CC", 0, 1, 0)]
    )
    assert {warehouse.current_version(RAW_TABLE % code).number for code in CODES} == {1}


def test_completed_load_keeps_outcomes_and_deletes_staged_records(warehouse, files):
    outcomes = load_accounts(warehouse, files, CODES, "nightly")
    assert not list(
        Path(urlsplit(warehouse.root).path, "ingestion_work").rglob("*.parquet")
    )
    assert load_accounts(warehouse, failing(files), CODES, "nightly") == outcomes


def test_resuming_load_with_different_accounts_raises(warehouse, files):
    AccountLoad.start(warehouse, files, ["AA"], "nightly")
    with pytest.raises(ValueError, match="other accounts"):
        AccountLoad.start(warehouse, files, ["BB"], "nightly")


def test_load_log_lists_every_loaded_file(spark, messy_dir):
    log_df = account_load_log(spark, messy_dir)
    assert_matches_sql(
        log_df.drop("load_id", "loaded_at"), load_sql("logged_files"), messy_dir
    )
    (load_metadata,) = log_df.select("load_id", "loaded_at").distinct().collect()
    assert None not in load_metadata


def test_imports_single_client_and_rejects_unknown_client(spark, tiny_dir):
    first_row = client_imports_run(spark, tiny_dir).first()
    assert client_imports_run(
        spark, tiny_dir, client=first_row.client_code
    ).collect() == [first_row]
    with pytest.raises(ValueError, match="nobody"):
        client_imports_run(spark, tiny_dir, client="nobody")


def test_export_is_overwritten_only_when_all_imports_succeed(spark, warehouse, files):
    for _ in range(2):
        export_df = imports.import_and_export(warehouse, files, ACCOUNTS)
    assert export_df.columns[3:] == ["id", "zip", "name", "opt.in", "ID__2", "zip__2"]
    assert_rows_equal(export_df, warehouse.read(imports.STAGING_TABLE))
    (folder,) = warehouse.folders(imports.EXPORT_TABLE)
    partitions = {
        path.name for path in Path(urlsplit(folder).path).iterdir() if path.is_dir()
    }
    assert partitions == {"client_code=north", "client_code=south"}

    with pytest.raises(imports.IncompleteImportError, match=r"BB \(failed\)"):
        imports.import_and_export(
            warehouse,
            landed_files(spark, {**FILES, "account_BB.csv": '"cut off'}),
            ACCOUNTS,
        )
    assert warehouse.read(imports.EXPORT_TABLE).count() == 4
