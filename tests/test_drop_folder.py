"""Tests for drop folder account loads at any file size, and for the ledger. Files are synthetic, many corrupt."""

import itertools
import os
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, length, substring_index

from almoner.expected import get_expected_sql, load_sql
from almoner.plans.accounts.jobs import (
    account_csv_values,
    account_file_import,
    account_file_selection,
    account_schema_drift,
    account_value_checks,
    csv_bad_line_report,
)
from almoner.plans.accounts.ledger import (
    LEDGER_TABLE,
    publish_ledger,
    written_amount,
    written_date,
)
from almoner.plans.accounts.loading import LOAD_LOG_TABLE, RAW_TABLE, load_accounts
from almoner.plans.accounts.roster import Account
from almoner.plans.contacts.jobs import prospect_contact_match
from almoner.plans.contacts.linkage import file_prospects
from almoner.plans.skills.jobs import sheet_export_charts, wide_sheet_scan
from almoner.session import session_settings
from almoner.sources import csv_pieces
from almoner.sources.drop_folder import DropFolder, read_drop_folder
from almoner.sources.landing import file_regex_select
from tests.comparison import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.datasets import table, write_folder
from tests.faults import failing_write, make_unreadable
from tests.test_csv import parse_csv_reference

ACCOUNTS = [
    Account("AA", "north", True),
    Account("A+", "007", True),
    Account("CC", "west", False),
]


def statuses_by_account(outcomes):
    return {outcome.account_code: outcome.status for outcome in outcomes}


@pytest.mark.parametrize(
    "block_bytes", [None, 3, 16], ids=["whole", "tiny blocks", "small blocks"]
)
def test_block_size_does_not_affect_records_or_malformed_flag(
    spark, tmp_path, in_blocks, block_bytes
):
    rng = random.Random(5)
    fields = [
        "",
        "x",
        "é",
        'in"ch',
        "\r",
        "\N{BOM}",
        '"\n"',
        '","',
        '""""',
        '"\n""\n"',
        '"\r\n\n,"',
        '"a\n,""b"",\n"',
    ]
    texts = [
        "".join(chars)
        for size in range(4)
        for chars in itertools.product('a,"\r\n\N{BOM}', repeat=size)
    ]
    for _ in range(300):
        lines = (
            ",".join(rng.choices(fields, k=2)) + rng.choice(["\n", "\r\n", "\n\r\n"])
            for _ in range(6)
        )
        text = "".join(lines)
        offset = rng.randrange(len(text))
        texts.append(
            rng.choice(
                [text, text[:-1], text[:offset], text[:offset] + '"' + text[offset:]]
            )
        )
    if block_bytes:
        in_blocks(block_bytes)
    folder = write_folder(
        tmp_path, {f"{i}~x.csv": text for i, text in enumerate(texts)}
    )
    all_chunks = (
        DropFolder(spark, folder)
        .csv_pieces()
        .orderBy("file_id", "records_before")
        .collect()
    )

    chunks_per_file = [
        list(chunks)
        for _, chunks in itertools.groupby(all_chunks, lambda chunk: chunk.file_id)
    ]
    for text, chunks in zip(texts, chunks_per_file, strict=True):
        rows = parse_csv_reference(text.removeprefix("\N{BOM}"))
        is_malformed = None in rows or len(set(map(len, rows))) > 1
        [row_count] = [
            chunk.row_count for chunk in chunks if chunk.row_count is not None
        ]
        assert any(chunk.malformed for chunk in chunks) == is_malformed, repr(text)
        if not is_malformed:
            records = [
                pair
                for chunk in chunks
                for pair in enumerate(chunk.records or [], chunk.records_before or 0)
            ]
            assert records == list(enumerate(rows[1:])) and row_count == len(
                records
            ), repr(text)
            assert all(
                chunk.header == (rows[0] if rows else None) for chunk in chunks
            ), repr(text)


def test_large_file_is_split_across_tasks_and_bad_record_fails_only_its_account(
    spark, warehouse, tmp_path, in_blocks
):
    text = "id,note\n" + "".join(f'{i},"line one\nline two"\n' for i in range(3000))
    contents = {
        "1~account_AA_large.csv": text,
        "deep/er/2~account_AA_header.csv": "id\n",
        "3~account_AA_empty.csv": "",
        "4~account_AA_blank.csv": "\n" * 9000,
        "5~account_BB.csv": text.replace("\n2000,", "\n2000,extra,"),
        "6~account_CC.csv": text.encode() + b"1,\xe9\n",
        "7~account_DD.csv.gz": b"not even compressed",
    }
    in_blocks(4000)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        folder = DropFolder(spark, write_folder(tmp_path / "drop [1]", contents))
        outcomes = load_accounts(warehouse, folder, ["AA", "BB", "CC", "DD", "EE"])
    assert statuses_by_account(outcomes) == {
        "AA": "loaded",
        "BB": "failed",
        "CC": "failed",
        "DD": "failed",
        "EE": "no_files",
    }
    raw_df = warehouse.read(RAW_TABLE % "AA")
    assert_rows_equal(
        raw_df, [("1", str(i + 1), str(i), "line one\nline two") for i in range(3000)]
    )
    assert (
        raw_df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0] < 1500
    )
    assert_rows_equal(
        warehouse.read(LOAD_LOG_TABLE).select("file_id", "row_count"),
        [(1, 3000), (2, 0), (3, 0), (4, 0)],
    )


def test_reassembles_multi_block_record_only_if_well_formed_and_within_limit(
    spark, tmp_path, in_blocks, monkeypatch
):
    max_lengths = {}
    original_with_records = csv_pieces._with_records

    def with_records_spy(texts):
        lengths_df = texts.groupBy(substring_index("path", "/", -1)).agg(
            F.max(length("text"))
        )
        max_lengths.update(lengths_df.collect())
        return original_with_records(texts)

    monkeypatch.setattr(csv_pieces, "_with_records", with_records_spy)
    monkeypatch.setattr(csv_pieces, "MAX_RECORD_BYTES", 10_000)
    in_blocks(300)
    prefix, lines = 'a\n"', "x\n" * 3000
    suffixes = {
        "never": "",
        "broken": '"y"\n',
        "proper": '"\nb',
        "beyond_a_value": lines + '"',
    }
    folder = write_folder(
        tmp_path, {name: prefix + lines + suffix for name, suffix in suffixes.items()}
    )
    chunks = DropFolder(spark, folder).csv_pieces().orderBy("records_before").collect()
    assert set(suffixes) - {chunk.file_name for chunk in chunks if chunk.malformed} == {
        "proper"
    }
    assert [
        record
        for chunk in chunks
        if chunk.file_name == "proper"
        for record in chunk.records
    ] == [[lines], ["b"]]
    assert [name for name in suffixes if max_lengths[name] > 300] == ["proper"]


@pytest.mark.parametrize("is_large", [False, True])
def test_file_matching_no_account_is_never_opened(
    spark, warehouse, tmp_path, in_blocks, is_large
):
    contents = {"account_A+.csv": "id\n1\n", "account_A+/account_AA.csv": "id\n2\n"}
    folder = DropFolder(spark, write_folder(tmp_path / "drop", contents))
    make_unreadable(tmp_path / "drop/account_A+/account_AA.csv")
    if is_large:
        in_blocks(100)
    assert statuses_by_account(load_accounts(warehouse, folder, ["A+"])) == {
        "A+": "loaded"
    }
    assert_rows_equal(
        file_regex_select(read_drop_folder(spark, folder.path), r"A\+").select(
            "content"
        ),
        [("id\n1\n",)],
    )
    with pytest.raises(Exception, match="account_AA.csv"):
        load_accounts(warehouse, folder, ["AA"])


@pytest.mark.parametrize("block_bytes", [None, 40], ids=["whole", "in blocks"])
def test_folder_file_selection_and_bad_records_match_table_source(
    spark, messy_dir, messy_folder, in_blocks, block_bytes
):
    if block_bytes:
        in_blocks(block_bytes)
    for job in (account_file_selection, csv_bad_line_report):
        assert_matches_sql(
            job(spark, messy_dir, drop_folder=messy_folder),
            get_expected_sql(job),
            messy_dir,
        )


@pytest.mark.parametrize("block_bytes", [None, 40], ids=["whole", "in blocks"])
@pytest.mark.parametrize(
    "job", [account_csv_values, account_value_checks, account_schema_drift]
)
def test_folder_reports_match_table_source(
    spark, messy_dir, messy_folder, in_blocks, job, block_bytes
):
    if block_bytes:
        in_blocks(block_bytes)
    assert_matches_sql(
        job(spark, messy_dir, drop_folder=messy_folder),
        get_expected_sql(job),
        messy_dir,
    )


@pytest.mark.parametrize(
    "job", [prospect_contact_match, wide_sheet_scan, sheet_export_charts]
)
def test_folder_contact_linkage_and_sheets_match_table_source(
    spark, messy_dir, messy_folder, job
):
    assert_matches_sql(
        job(spark, messy_dir, drop_folder=messy_folder),
        get_expected_sql(job),
        messy_dir,
    )


def test_folder_prospects_match_table_source(spark, messy_dir, messy_folder):
    assert_matches_sql(
        file_prospects(DropFolder(spark, messy_folder)),
        load_sql("file_prospects"),
        messy_dir,
    )


def test_non_utf8_file_is_reported_once(spark, tmp_path):
    folder = write_folder(
        tmp_path,
        {"1~account_A.csv": b"a\n\xe9\n\xe9\n", "2~account_A.csv.gz": b"\x1f\x8b"},
    )
    report_df = csv_bad_line_report(spark, "", drop_folder=folder).select(
        "file_id", "record_no", "problem"
    )
    assert_rows_equal(report_df, [(1, None, "not_utf8"), (2, None, "not_utf8")])


def test_folder_import_and_load_log_match_table_source(
    spark, warehouse, messy_dir, messy_folder
):
    report_df = account_file_import(
        spark, messy_dir, warehouse, drop_folder=messy_folder
    )
    assert_matches_sql(report_df, get_expected_sql(account_file_import), messy_dir)
    log_df = warehouse.read(LOAD_LOG_TABLE).drop("load_id", "loaded_at")
    assert_matches_sql(log_df, load_sql("logged_files"), messy_dir)


def test_ledger_keeps_latest_record_versions_and_is_unchanged_by_failed_write(
    spark, warehouse, tmp_path
):
    contents = {
        "9~account_AA.csv": "record_id,amount,email\nr1,1,old@mail.example\nr2,5,b@mail.example\nNA,1,\n ,1,\n",
        "10~account_AA.csv": 'status,amount,record_id,gift_date,amount\n,2,r1,,\n PAID ,"$1,200.5", r1 ,02/29/2024,9\n',
        "11~account_A%2B.csv": "record_id,Email,full_name\nr1,c@mail.example, Jo Doe \n",
        "12~account_CC.csv": 'record_id\n"r1\n',
    }
    folder = DropFolder(spark, write_folder(tmp_path / "drop", contents))
    expected = [
        (
            "north",
            "AA",
            "r1",
            3,
            10,
            None,
            None,
            date(2024, 2, 29),
            Decimal("1200.50"),
            "paid",
        ),
        ("north", "AA", "r2", 1, 9, None, "b@mail.example", None, 5, None),
        ("007", "A+", "r1", 1, 11, "Jo Doe", None, None, None, None),
    ]
    ledger_df = publish_ledger(warehouse, folder, ACCOUNTS, "agency")
    assert_rows_equal(ledger_df, expected)
    client_df = (
        spark.newSession().table("agency.gift_ledger").filter("client_code = '007'")
    )
    assert "(1 paths)" in get_physical_plan(client_df) and client_df.count() == 1

    write_folder(tmp_path / "drop", {"12~account_CC.csv": "record_id\nr7\n"})
    with failing_write(LEDGER_TABLE):
        publish_ledger(warehouse, folder, ACCOUNTS, "agency")
    assert_rows_equal(
        spark.newSession().table("agency.gift_ledger").select(ledger_df.columns),
        expected,
    )
    expected.append(("west", "CC", "r7", 1, 12, None, None, None, None, None))
    assert_rows_equal(publish_ledger(warehouse, folder, ACCOUNTS, "agency"), expected)


def test_files_without_id_prefix_are_ordered_by_modification_time(spark, tmp_path):
    names = [f"account_AA {i}%41.csv" for i in range(20)]
    write_folder(tmp_path, dict.fromkeys(names, "id\n"))
    for mtime, name in enumerate(names, 1_700_000_000):
        os.utime(tmp_path / name, (mtime, mtime))
    assert [
        file.file_name
        for file in read_drop_folder(spark, str(tmp_path)).orderBy("file_id").collect()
    ] == names


@pytest.mark.parametrize(
    ("function", "valid", "invalid"),
    [
        (
            written_date,
            {"2024-02-29": date(2024, 2, 29), "12/31/1999": date(1999, 12, 31)},
            [
                "2023-02-29",
                "31/12/1999",
                "2024-1-05",
                "1/5/2024",
                "2024",
                "0000-01-01",
                "2024-01-05\n",
                "٢٠٢٤-٠١-٠٥",
            ],
        ),
        (
            written_amount,
            {
                "-$1,0,0.5": Decimal("-100.5"),
                "007": 7,
                "9999999999999999.99": Decimal("9999999999999999.99"),
            },
            [
                "1.005",
                "1.",
                ".5",
                "+1",
                "1e3",
                "$",
                "(5)",
                "1 000",
                "12345678901234567",
                "5\n",
            ],
        ),
    ],
)
def test_parses_dates_and_amounts_only_in_supported_formats(
    spark, function, valid, invalid
):
    expected = {**valid, **dict.fromkeys([*invalid, None])}
    assert_rows_equal(
        table(spark, "text string", zip(expected)).select(
            "text", function(col("text"))
        ),
        expected.items(),
    )
