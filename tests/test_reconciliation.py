"""Tests for reconciling marts against raw catalog tables. All rows are synthetic."""

from decimal import Decimal

import pytest

from almoner import Warehouse
from almoner.plans.crm.jobs import catalog_mart_reconciliation
from tests.comparison import assert_rows_equal
from tests.datasets import raw_table

GIFTS = [
    ("twice", "spring", "10.00", True),
    ("twice", "autumn", "1.00", True),
    ("twice", "spring", None, True),
    ("once", None, "100.00", True),
    ("unknown", "spring", "1000.00", True),
    (None, "spring", "-0.50", True),
    ("once", "spring", "7.00", False),
]
MEMBERS = [("twice", "spring", True)] * 3 + [
    ("once", "gone", True),
    ("once", "spring", False),
    (None, "spring", True),
]


@pytest.fixture(scope="module")
def schema(spark):
    table_specs = {
        "contact": ("json", "id", [("twice",), ("twice",), ("once",), (None,)]),
        "opportunity": ("orc", "contactid campaignid amount iswon", GIFTS),
        "campaign": (
            "parquet",
            "id name",
            [("spring", "Spring"), ("spring", "Spring appeal"), ("autumn", "Autumn")],
        ),
        "campaign_member": ("orc", "contactid campaignid hasresponded", MEMBERS),
    }
    spark.sql("CREATE DATABASE fundraising")
    for name, (file_format, columns, rows) in table_specs.items():
        raw_table(spark, f"crm_{name}", columns, rows).write.format(
            file_format
        ).saveAsTable(f"fundraising.{name}")
    return "fundraising"


def test_totals_reconcile_and_rerun_overwrites_only_marts(spark, warehouse, schema):
    source_total = Decimal("1110.50")
    expected = [
        ("lifetime_giving_amount", source_total, 2, Decimal("999.50"), 3, 33, 144),
        ("total_revenue_to_date", source_total, 3, Decimal("1099.50"), 3, 55, 66),
        ("direct_campaign_revenue", source_total, 4, Decimal("1100.50"), 2, 50, 60),
    ]
    catalog_mart_reconciliation(spark, f"catalog:{schema}", warehouse)
    assert_rows_equal(
        catalog_mart_reconciliation(spark, f"catalog:{schema}", warehouse), expected
    )
    assert [
        warehouse.read(mart).count() for mart in ("contact", "campaign_performance")
    ] == [4, 2]
    assert spark.table(f"{schema}.opportunity").count() == len(GIFTS)


def test_donor_mart_cannot_overwrite_raw_contact_table(spark, tmp_path, schema):
    session = spark.newSession()
    session.catalog.setCurrentDatabase(schema)
    with pytest.raises(ValueError, match="would replace the raw table"):
        catalog_mart_reconciliation(
            session,
            f"catalog:{schema}",
            Warehouse(session, str(tmp_path), catalog=True),
        )
