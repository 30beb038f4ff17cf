"""Large folder scans return the same rows as regular scans, without a driver-side file index. Files are synthetic."""

import pytest

from almoner.plans.stations.jobs import station_service_levels
from almoner.plans.stations.saved_documents import read_feed_folder
from almoner.session import session_settings
from almoner.sources import folder_scans
from almoner.sources.drop_folder import MAX_LENGTH_SETTING, DropFolder
from tests.comparison import assert_rows_equal
from tests.datasets import write_folder
from tests.test_feed_folder import TUESDAY, document, make_report

EDGE_CASE_FILES = {
    "1~plain.csv": "id\n1\n",
    "unnumbered.csv": "id\n2\n",
    "unnumbered empty.csv": "",
    "2~empty.csv": "",
    "3~latin.csv": b"id\n\xe9\n",
    "area=a%2Fb/deep er/4~a%20b.csv": "id\n4\n",
    "é ポ +%41%#?[x]{y}*;&'.csv": "id\n5\n",
    "_day=1/shown.csv": "id\n6\n",
    "_unfinished/hidden.csv": "id\n7\n",
    ".hidden.csv": "id\n8\n",
    "_hidden.csv": "id\n9\n",
    "hidden.csv._COPYING_": "id\n10\n",
    "other.txt": "id\n11\n",
}


def test_large_folder_scan_does_not_index_files_on_driver(spark, warehouse, tmp_path):
    contents = {
        f"{i}~station_status.json": document(make_report("a", i, 1))
        for i in range(20_001)
    }
    folder = write_folder(tmp_path / "saved", contents)
    assert not any(
        path.endswith(".json") for path in read_feed_folder(spark, folder).inputFiles()
    )
    expected = [("a", TUESDAY, 0, 0, 0, 20_000 + 7200, None)]
    assert_rows_equal(
        station_service_levels(spark, f"documents:{folder}", warehouse), expected
    )


@pytest.mark.parametrize("read", [DropFolder.contents, DropFolder.csv_pieces])
def test_large_folder_scan_matches_indexed_scan(spark, tmp_path, monkeypatch, read):
    folder = DropFolder(spark, write_folder(tmp_path / "dr op%20[1]", EDGE_CASE_FILES))
    expected = sorted(map(str, read(folder, r"\.csv").collect()))
    monkeypatch.setattr(folder_scans, "MAX_INDEXED_ENTRIES", 0)
    assert isinstance(
        folder_scans.scan_folder(spark, folder.path), folder_scans.LargeFolderScan
    )
    assert isinstance(
        folder_scans.scan_folder(spark, f"file://{folder.path}/"),
        folder_scans.LargeFolderScan,
    )
    assert (
        len(expected) == 8
        and sorted(map(str, read(folder, r"\.csv").collect())) == expected
    )


def test_large_folder_scan_does_not_open_unmatched_or_oversized_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folder_scans, "MAX_INDEXED_ENTRIES", 0)
    folder = write_folder(
        tmp_path, {"1~a.json": "{}", "2~a.json": " " * 11, "3~b.json": "{}"}
    )
    with session_settings(spark, {MAX_LENGTH_SETTING: "10"}):
        files = (
            DropFolder(spark, folder)
            .contents("a")
            .selectExpr("file_id", "string(content)")
        )
    for name in ("2~a.json", "3~b.json"):
        (tmp_path / name).unlink()
    assert_rows_equal(files, [(1, "{}"), (2, None)])
