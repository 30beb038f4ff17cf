"""Tests that a large CSV file is copied once, with minimal shuffle and one parse per value. All data is synthetic."""

import random
import re

import pytest

from almoner.sources import csv_pieces
from almoner.sources.csv_files import crm_csv_scan, csv_scan_strings
from almoner.sources.schemas import CRM_TABLES
from tests.comparison import assert_rows_equal
from tests.datasets import write_folder
from tests.workload import measured


def test_large_multiline_file_is_read_with_minimal_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_pieces, "WHOLE_FILE_BYTES", 0)
    rng = random.Random(0)
    rows = [
        (str(i), f"{rng.randbytes(40).hex()}\n{rng.randbytes(40).hex()}")
        for i in range(30_000)
    ]
    text = "id,note\n" + "".join(f'{row_id},"{note}"\n' for row_id, note in rows)
    with measured(spark) as workload:
        actual = csv_scan_strings(
            spark, write_folder(tmp_path, {"notes.csv": text})
        ).collect()
    assert sorted(map(tuple, actual)) == sorted(rows)
    assert workload.shuffled_bytes < 0.2 * len(text)
    assert 0 < workload.written_bytes < 1.5 * len(text)


@pytest.mark.parametrize("name", CRM_TABLES)
def test_typed_scan_codegen_stays_below_jit_method_size_limit(
    spark, tmp_path, capsys, name
):
    crm_csv_scan(spark, write_folder(tmp_path, {"export.csv": "id\n"}), name).explain(
        "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_reads_empty_values_duplicate_records_and_empty_files(spark, tmp_path):
    header = (
        "id,campaignid,contactid,status,hasresponded,firstrespondeddate,createddate\n"
    )
    folder = write_folder(
        tmp_path,
        {"members.csv": header + ',,,,,,\n"","","","","","",""\n' * 2, "empty.csv": ""},
    )
    assert_rows_equal(
        crm_csv_scan(spark, folder, "crm_campaign_member"), [(None,) * 7] * 4
    )
    assert_rows_equal(csv_scan_strings(spark, f"{folder}/empty.csv"), [])
