"""Tests that low-cardinality columns share one profiling scan without affecting the counts. All rows are synthetic."""

import pytest

from almoner.operators.quality import SHARED_SCAN_VALUES, profile_columns
from almoner.plans.crm.csv_load import load_crm_exports
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.datasets import table, write_folder
from tests.workload import measured

SCHEMA = "count string, `opt.in` string, position decimal(18,2), value_0 timestamp_ntz, column_name boolean"
ROWS = [
    *[("é", "é", "1.10", "2024-03-10T02:30:00.000001", None)] * 2,
    ("", None, "1.1", "2024-03-10T02:30:00.000002", None),
    ("É ", "null", "-1.10", None, None),
    (None,) * 5,
]
EXPECTED_PROFILES = [
    ("count", 5, 1, 3, 4),
    ("opt.in", 5, 2, 2, 6),
    ("position", 5, 1, 2, None),
    ("value_0", 5, 2, 2, None),
    ("column_name", 5, 5, 0, None),
]


@pytest.mark.parametrize(
    "estimate", [0, SHARED_SCAN_VALUES // 2, SHARED_SCAN_VALUES * 2]
)
def test_cardinality_estimates_do_not_affect_counts(spark, estimate):
    df = table(spark, SCHEMA, ROWS)
    estimates = dict.fromkeys(df.columns, estimate)
    assert_rows_equal(profile_columns(df, estimates), EXPECTED_PROFILES)
    empty_profiles = [
        (name, 0, 0, 0, None if length is None else 0)
        for name, *_, length in EXPECTED_PROFILES
    ]
    assert_rows_equal(profile_columns(df.limit(0), estimates), empty_profiles)


def test_high_cardinality_column_is_scanned_separately(spark, warehouse):
    df = warehouse.replace("rows", table(spark, SCHEMA, ROWS))
    estimates = dict.fromkeys(df.columns, 3) | {"count": SHARED_SCAN_VALUES}
    plan = get_physical_plan(profile_columns(df, estimates))
    assert plan.count("FileScan") == 2 and "ReadSchema: struct<count:string>" in plan


def test_loaded_low_cardinality_table_is_scanned_once(spark, warehouse, tmp_path):
    header = (
        "id,campaignid,contactid,status,hasresponded,firstrespondeddate,createddate\n"
    )
    members_csv = header + "".join(
        f"m{i},c{i % 7},,Sent,true,2024-01-05,\n" for i in range(500)
    )
    exports = {"crm_campaign_member": members_csv, "crm_contact": ""}
    folders = {
        name: write_folder(tmp_path / name, {"export.csv": text})
        for name, text in exports.items()
    }
    profiles_df = load_crm_exports(warehouse, folders)
    with measured(spark) as workload:
        profiles = profiles_df.collect()
    assert len(profiles) == 17 and workload.read_rows == 500
    assert {
        ("crm_campaign_member", "campaignid", 500, 0, 7, 1000),
        ("crm_contact", "id", 0, 0, 0, 0),
    } <= set(profiles)
