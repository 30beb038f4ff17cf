"""Tests for parsing CSV from columns and files: round trips and malformed record detection. All data is synthetic."""

import csv
import gzip
import io
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from almoner.functions.csv_text import parse_csv_header, parse_csv_rows
from almoner.functions.text import deduplicate_column_names
from almoner.plans.crm.jobs import crm_export_load
from almoner.plans.skills.sheets import read_sheet
from almoner.session import session_settings
from almoner.sources import csv_pieces
from almoner.sources.csv_files import (
    MALFORMED_MESSAGE,
    crm_csv_scan,
    csv_scan_strings,
    write_csv,
)
from almoner.sources.drop_folder import read_drop_folder
from almoner.sources.schemas import CRM_TABLES
from almoner.sources.tables import source_scan
from tests.comparison import assert_rows_equal
from tests.datasets import raw_table, table

MEMBER_HEADER = (
    "id,campaignid,contactid,status,hasresponded,firstrespondeddate,createddate\n"
)
CAMPAIGN_HEADER = "id,name,type,status,startdate,enddate,actualcost,isactive,createddate,description\n"


def parse_csv_reference(text):
    """Parse CSV text with a reference state machine. ``None`` marks a record whose quoted field is not properly closed."""
    rows, fields, state = [], [""], "start"
    for i, char in enumerate([*text, "\n"]):
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.replace('"', "")
        elif text.startswith("\r\n", i):
            continue
        elif char == "\n":
            rows += [fields] if fields != [""] or state == "closed" else []
            fields, state = [""], "start"
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed":
            return [*rows, None]
        else:
            fields[-1] += char
            state = "plain"
    return [*rows, None] if state == "quoted" else rows


def write_files(folder, contents):
    for name, text in contents.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_parser_matches_reference_on_all_short_inputs(spark):
    texts = [
        "".join(chars)
        for size in range(7)
        for chars in itertools.product('a,"\r\n', repeat=size)
    ]
    parsed_df = table(spark, "text string", zip(texts)).select(
        "text", parse_csv_rows("text"), parse_csv_header("text")
    )
    for text, rows, header in parsed_df.collect():
        assert rows == parse_csv_reference(text), repr(text)
        assert header == (rows[0] if rows else None)


@pytest.mark.parametrize(("start", "line_end"), [("", "\n"), ("\N{BOM}", "\r\n")])
def test_records_round_trip_exactly(spark, start, line_end):
    rng = random.Random(3)
    tokens = ["a", " ", ",", '"', "\n", "\r\n", "\\", "NA", "007", "é", "\N{BICYCLE}"]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(300)
    ]
    rows.append(['a very long "note",\n' * 100_000, "b" * 1_000_000, *[""] * 50_000])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(rows)
    assert (
        table(spark, "text string", [(start + buffer.getvalue(),)])
        .select(parse_csv_rows("text"))
        .first()[0]
        == rows
    )


def test_files_are_read_as_strings_and_aligned_by_header_name(spark, tmp_path):
    files = {
        "first.csv": 'id,name,zip\n001,"Doe, Jo",02134\n002,"say ""hi"", ok",\n003,"two\nlines",""\n',
        "second [copy] 100%.csv": '\N{BOM}zip,opt.in,name,id\r\n00501,5" nail,NA,004\r\n',
        "third.csv": "id,name\n",
        "unfilled.csv": "",
    }
    df = csv_scan_strings(spark, write_files(tmp_path, files))
    assert df.columns == ["id", "name", "zip", "opt.in"]
    assert_rows_equal(
        df,
        [
            ("001", "Doe, Jo", "02134", None),
            ("002", 'say "hi", ok', None, None),
            ("003", "two\nlines", None, None),
            ("004", "NA", "00501", '5" nail'),
        ],
    )


BAD_RECORDS = (
    "k,,,,,,,,,,extra",
    "k,,",
    "k,,,,,,,maybe,,",
    "k,,,,2024-13-45,,,,,",
    "k,,,,2024,,,,,",
    "k,,,,2024-01-05 junk,,,,,",
    "k,,,,,,,,2024-01-05T10:00:00.1234567,",
    'k,,,,,,"12,50",,,',
    "k,,,,,,1.005,,,",
    "k,,,,,,12345678901234567,,,",
    'k,"n"x,,,,,,,,',
    'k,,,,,,,,,"open\nl,,,,,,,,,swallowed',
)


@pytest.mark.parametrize("record", BAD_RECORDS)
def test_malformed_record_raises(spark, tmp_path, record):
    folder = write_files(tmp_path, {"campaigns.csv": f"{CAMPAIGN_HEADER}{record}\n"})
    with pytest.raises(Exception, match=f"{MALFORMED_MESSAGE} in .*campaigns.csv"):
        crm_csv_scan(spark, folder, "crm_campaign").collect()


@pytest.mark.parametrize("record", [*BAD_RECORDS[:2], *BAD_RECORDS[-2:]])
def test_malformed_record_in_large_file_raises(spark, tmp_path, monkeypatch, record):
    monkeypatch.setattr(csv_pieces, "WHOLE_FILE_BYTES", 0)
    folder = write_files(tmp_path, {"campaigns.csv": f"{CAMPAIGN_HEADER}{record}\n"})
    with pytest.raises(Exception, match=f"{MALFORMED_MESSAGE} in .*campaigns.csv"):
        crm_csv_scan(spark, folder, "crm_campaign").count()


@pytest.mark.parametrize("whole_file_bytes", [1 << 20, 0])
def test_parses_mixed_line_endings_and_quotes_at_any_file_size(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(csv_pieces, "WHOLE_FILE_BYTES", whole_file_bytes)
    rng = random.Random(4)
    fields = [
        "",
        "x",
        '5" nail',
        'inch"',
        '"a,b"',
        '"\r"',
        '""""',
        '"\n"',
        '"a\r\n\n,""\n"',
    ]
    records = (
        ",".join(rng.choices(fields, k=2)) + rng.choice(["\n", "\r\n", "\n\n"])
        for _ in range(400)
    )
    text = "left,right\n" + "".join(records) + "no line end,x\r"
    expected = [
        [field or None for field in row] for row in parse_csv_reference(text)[1:]
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = csv_scan_strings(
            spark, write_files(tmp_path, {"mixed.csv": f"\N{BOM}{text}"})
        )
        assert df.columns == ["left", "right"]
        assert_rows_equal(df, expected)


def test_large_file_with_records_spanning_blocks_is_split_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_pieces, "WHOLE_FILE_BYTES", 0)
    notes = {100: "plain line\n" * 500, 200: 'a "quoted" line\n' * 300}
    rows = [(str(i), notes.get(i, "\n" if i % 3 else "two\nlines")) for i in range(600)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("id", "note"), *rows])
    folder = write_files(tmp_path, {"notes.csv": "\n" * 1500 + buffer.getvalue()})
    settings = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        actual = (
            csv_scan_strings(spark, folder)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert sorted((row.id, row.note) for row in actual) == sorted(rows)
    assert max(Counter(row.task for row in actual).values()) < len(rows) / 2


def test_decompresses_gzip_and_rejects_non_utf8_files(spark, tmp_path):
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(b'id,note\r\n1,"two\nlines"\r\n')
    )
    assert_rows_equal(csv_scan_strings(spark, str(tmp_path)), [("1", "two\nlines")])
    (tmp_path / "latin.csv").write_bytes("id,note\n2,é\n".encode("latin-1"))
    with pytest.raises(Exception, match="latin.csv: the text is not UTF-8"):
        csv_scan_strings(spark, str(tmp_path)).collect()


def test_export_with_missing_column_raises(spark, tmp_path):
    with pytest.raises(Exception, match="members.csv: the header lacks campaignid"):
        crm_csv_scan(
            spark,
            write_files(tmp_path, {"members.csv": "Id\nm\n"}),
            "crm_campaign_member",
        ).collect()


def test_typed_exports_round_trip_in_any_column_order(spark, tmp_path):
    texts = [
        " 007 ",
        "NA",
        '"',
        '""',
        '\\"',
        "\\",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        " ",
        "#x",
        'x,"y"',
        None,
    ]
    rows = [
        (text, text, "-1234567890123456.78", "1900-01-01", "2024-03-10T02:30:00.000001")
        for text in texts
    ]
    campaigns_df = raw_table(
        spark, "crm_campaign", "id description actualcost startdate createddate", rows
    )
    folders = [str(tmp_path / "forwards"), str(tmp_path / "backwards")]
    write_csv(campaigns_df, folders[0])
    write_csv(campaigns_df.select(campaigns_df.columns[::-1]), folders[1])
    assert_rows_equal(
        crm_csv_scan(spark, folders, "crm_campaign"), campaigns_df.union(campaigns_df)
    )


def test_malformed_export_leaves_all_raw_tables_unchanged(
    spark, warehouse, tiny_dir, tmp_path
):
    for name in CRM_TABLES:
        write_csv(source_scan(spark, tiny_dir, name), str(tmp_path / name))
    assert crm_export_load(spark, str(tmp_path), warehouse).count() == 38
    write_files(tmp_path / "crm_campaign_member", {"late.csv": f"{MEMBER_HEADER}m,,\n"})
    with pytest.raises(Exception, match=MALFORMED_MESSAGE):
        crm_export_load(spark, str(tmp_path), warehouse)
    for name in CRM_TABLES:
        assert warehouse.current_version(f"raw.{name}").number == 1
        assert_rows_equal(
            warehouse.read(f"raw.{name}"),
            source_scan(spark, tiny_dir, name).replace("", None),
        )


def test_read_sheet_returns_wide_format(spark, tmp_path):
    sheet_df = read_sheet(
        spark,
        write_files(tmp_path, {"team.csv": 'Topic,B. Lee,"Ash, Cy"\nSQL, 2,2.5\n'}),
    )
    assert sheet_df.columns == ["skill", "B. Lee", "Ash, Cy"]
    assert_rows_equal(sheet_df, [("SQL", 2, None)])


def test_read_drop_folder_includes_empty_files(spark, tmp_path):
    contents = {"account_A [1].csv": "id\né\n", "account_A 100%.csv": ""}
    files_df = read_drop_folder(spark, write_files(tmp_path, contents))
    assert_rows_equal(files_df.select("file_name", "content"), contents.items())


def test_deduplicates_column_names_case_insensitively():
    names = deduplicate_column_names(
        ["Email", "email", "email", "email__2", "", "id"], reserved=["ID"]
    )
    assert names == ["Email__4", "email", "email__3", "email__2", "unnamed", "id__2"]
