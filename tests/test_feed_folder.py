"""Tests for feed imports from saved documents and for station service levels. The inline documents are synthetic."""

import json
import os
from datetime import UTC, date
from urllib.parse import quote

from almoner import Warehouse
from almoner.plans.stations import importing
from almoner.plans.stations.jobs import station_service_levels
from almoner.plans.stations.saved_documents import read_feed_folder
from almoner.plans.stations.service_levels import SERVICE_LEVELS_TABLE
from almoner.session import session_settings
from almoner.sources.drop_folder import MAX_LENGTH_SETTING
from almoner.sources.tables import source_scan
from tests.comparison import assert_rows_equal
from tests.datasets import write_folder
from tests.faults import failing_write, make_unreadable

MIDNIGHT = 1_733_184_000
MONDAY = date(2024, 12, 2)
TUESDAY = date(2024, 12, 3)


def document(*stations):
    return json.dumps({"last_updated": 1, "data": {"stations": stations}}, indent=2)


def make_report(station_id, offset_seconds, bikes, docks=5, is_renting=1):
    counts = {
        "num_bikes_available": bikes,
        "num_docks_available": docks,
        "is_renting": is_renting,
    }
    return {
        "station_id": station_id,
        "last_reported": MIDNIGHT + offset_seconds,
        **counts,
    }


def test_folder_import_and_quarantine_match_table_source(
    spark, warehouse, messy_dir, tmp_path
):
    feed_df = source_scan(spark, messy_dir, "station_feed").replace(
        "odd", "o/d d+%", ["area"]
    )
    folder = tmp_path / "saved"
    for row in feed_df.collect():
        path = f"area={quote(row.area, safe='')}/{row.fetch_id}~{row.object_name}.json"
        write_folder(folder, {path: row.body or ""})
        os.utime(
            folder / path, (0, int(row.fetched_at.replace(tzinfo=UTC).timestamp()))
        )
    reference_warehouse = Warehouse.scratch(spark)
    expected = importing.feed_import(reference_warehouse, feed_df)
    for name, df in importing.feed_import(
        warehouse, read_feed_folder(spark, str(folder))
    ).items():
        assert_rows_equal(df, expected[name])
    null_if_empty_exprs = "IF(body <> '', fetched_at, NULL)", "nullif(body, '')"
    expected_quarantine_df = reference_warehouse.read(
        importing.QUARANTINE_TABLE
    ).selectExpr("fetch_id", "area", "object_name", *null_if_empty_exprs)
    assert_rows_equal(
        warehouse.read(importing.QUARANTINE_TABLE), expected_quarantine_df
    )


def test_quarantines_empty_oversized_and_undecodable_files_and_skips_unrelated_files(
    spark, warehouse, tmp_path
):
    valid_json = document(make_report("s", 0, 1))
    contents = {
        "2024/12/station_status.json": valid_json,
        "1~station_status.json": "",
        "2~station_status.json": valid_json + " " * 1000,
        "3~station_status.json": valid_json.encode().replace(b'"s"', b'"\xe9"'),
        "4~station_status_old.json": valid_json,
    }
    folder = write_folder(tmp_path / "saved", contents)
    make_unreadable(tmp_path / "saved/4~station_status_old.json")
    with session_settings(spark, {MAX_LENGTH_SETTING: "1000"}):
        tables = importing.feed_import(warehouse, read_feed_folder(spark, folder))
    assert [df.count() for df in tables.values()] == [1, 0]
    quarantine_df = warehouse.read(importing.QUARANTINE_TABLE).select(
        "fetch_id", "area"
    )
    assert_rows_equal(quarantine_df, [(1, None), (2, None), (3, None)])


def test_readings_are_forward_filled_up_to_two_hours_and_split_at_midnight(
    spark, warehouse, tmp_path
):
    first_fetch = [
        make_report("a", -3000, 4),
        make_report("a", -1000, 9),
        make_report("a", 500, 10, docks=0),
        make_report("a", 600, -1),
    ]
    second_fetch = [
        make_report("a", -1000, 7),
        make_report("a", -1000, 0, docks=0),
        make_report("a", 50_000, 0, is_renting=0),
    ]
    edge_cases = [
        make_report("b", -7200, 3, None, None),
        make_report(None, 0, 1),
        make_report("c", 2**63 - 1 - MIDNIGHT, 1),
    ]
    contents = {
        "9~station_status.json": document(*first_fetch, *edge_cases),
        "10~station_status.json": document(*second_fetch),
        "1~station_information.json": document(
            {"station_id": "a", "capacity": 10}, {"station_id": "b", "capacity": 0}
        ),
    }
    source = f"documents:{write_folder(tmp_path / 'saved', contents)}"
    expected = [
        ("a", MONDAY, 0, 1000, 0, 2000, 4 * 2000 / 3000 / 10),
        ("a", TUESDAY, 7200, 500, 7200, 0, 10 * 7200 / 14_900 / 10),
        ("b", MONDAY, 0, 0, 0, 7200, None),
    ]
    for _ in range(2):
        assert_rows_equal(station_service_levels(spark, source, warehouse), expected)

    write_folder(
        tmp_path / "saved", {"12~station_status.json": document(make_report("d", 0, 1))}
    )
    with failing_write("dc.station_information"):
        station_service_levels(spark, source, warehouse)
    assert_rows_equal(warehouse.read(SERVICE_LEVELS_TABLE), expected)
    assert warehouse.read("dc.station_status").count() == 10
