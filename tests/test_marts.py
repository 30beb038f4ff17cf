"""Tests for building and publishing the donor and campaign marts, using hand-calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from almoner.functions import giving
from almoner.operators.quality import check_not_null, check_unique
from almoner.plans.crm import build, jobs, staging
from almoner.plans.crm.campaign_mart import campaign_performance
from almoner.plans.crm.donor_mart import build_contact_mart
from tests.comparison import assert_rows_equal
from tests.datasets import raw_table, table
from tests.faults import INJECTED_FAILURE_MESSAGE, failing

AS_OF = date(2024, 12, 31)

OPPORTUNITIES = [
    ("O1", "C1", "K1", 100, "2020-01-15", True),
    ("O2", "C1", None, 50, "2024-12-01", True),
    ("O3", "C1", "K2", 999, "2024-12-20", False),
    ("O4", "C2", "K2", 500, "2023-06-30", True),
    ("O5", "C4", "K1", None, "2024-01-01", True),
    ("O6", "C5", "K3", -20, "2025-03-01", True),
    ("O7", "C6", "K1", 70, "2024-05-05", None),
    ("O8", None, "K1", 300, "2024-02-02", True),
    ("O9", None, "K4", 70, "2024-02-03", True),
]
CAMPAIGNS = [("K1", 200), ("K2", 0), ("K3", None), ("K4", 80), ("K5", 50)]
MEMBERS = [
    ("CM1", "K1", "C1", True),
    ("CM2", "K1", "C2", True),
    ("CM3", "K1", "C2", True),
    ("CM4", "K1", "C3", True),
    ("CM5", "K2", "C2", True),
    ("CM6", "K2", "C1", False),
    ("CM7", "K3", "C5", True),
    ("CM8", "K4", "C1", None),
    ("CM9", "K5", None, True),
]


def create_raw_contacts(spark, *ids):
    return raw_table(spark, "crm_contact", "id", zip(ids))


@pytest.fixture
def raw(spark):
    gift_columns = "id contactid campaignid amount closedate iswon"
    member_columns = "id campaignid contactid hasresponded"
    return {
        "crm_contact": create_raw_contacts(spark, "C1", "C2", "C3", "C4", "C5", "C6"),
        "crm_opportunity": raw_table(
            spark, "crm_opportunity", gift_columns, OPPORTUNITIES
        ),
        "crm_campaign": raw_table(spark, "crm_campaign", "id actualcost", CAMPAIGNS),
        "crm_campaign_member": raw_table(
            spark, "crm_campaign_member", member_columns, MEMBERS
        ),
    }


def build_donor_mart(raw, as_of=AS_OF):
    contacts = staging.stage_contacts(raw["crm_contact"])
    return build_contact_mart(
        contacts, staging.stage_opportunities(raw["crm_opportunity"]), as_of
    )


def test_donor_measures(raw):
    measures = (
        "lifetime_giving_amount",
        "lifetime_gift_count",
        "avg_gift_amount",
        "campaigns_supported",
    )
    assert_rows_equal(
        build_donor_mart(raw).select(
            "contact_id", *measures, "donor_tenure_years", "days_since_last_gift"
        ),
        [
            ("C1", 150, 2, 75.0, 1, 5.0, 30),
            ("C2", 500, 1, 500.0, 1, 1.5, 550),
            ("C3", 0, 0, None, 0, None, None),
            ("C4", 0, 1, None, 1, 1.0, 365),
            ("C5", -20, 1, -20.0, 1, -0.2, -60),
            ("C6", 0, 0, None, 0, None, None),
        ],
    )


def test_giving_tier_uses_amount_and_is_donor_uses_gift_count(raw):
    assert_rows_equal(
        build_donor_mart(raw).select(
            "contact_id", "is_donor", "giving_tier", "donor_frequency_category"
        ),
        [
            ("C1", True, "$100 - $499", "Occasional Donor"),
            ("C2", True, "$500 - $999", "One-Time Donor"),
            ("C3", False, "Non-Donor", "Never Donated"),
            ("C4", True, "Non-Donor", "One-Time Donor"),
            ("C5", True, "Under $100", "One-Time Donor"),
            ("C6", False, "Non-Donor", "Never Donated"),
        ],
    )


def test_duplicate_contact_is_double_counted_and_null_id_has_null_measures(spark, raw):
    mart = build_donor_mart(
        {**raw, "crm_contact": create_raw_contacts(spark, "C1", "C1", None)}
    )
    assert_rows_equal(
        mart.select(
            "contact_id",
            "lifetime_giving_amount",
            "lifetime_gift_count",
            "is_donor",
            "giving_tier",
        ),
        [("C1", 300, 4, True, "$100 - $499")] * 2
        + [(None, None, None, False, "$10,000+")],
    )


def test_as_of_defaults_to_current_date(raw):
    donor = build_donor_mart(raw, as_of=None).filter("contact_id = 'C1'")
    assert donor.selectExpr(
        "date_add(last_gift_date, days_since_last_gift) = current_date()"
    ).first()[0]


def test_campaign_measures(raw):
    mart = campaign_performance(
        staging.stage_campaigns(raw["crm_campaign"]),
        staging.stage_campaign_members(raw["crm_campaign_member"]),
        staging.stage_opportunities(raw["crm_opportunity"]),
    )
    assert_rows_equal(
        mart.drop(
            "campaign_name",
            "campaign_type",
            "campaign_status",
            "start_date",
            "end_date",
        ),
        [
            ("K1", 3, 1150, 1150 / 3, 100, 750.0, 200, 950, 475.0, 275.0),
            ("K2", 1, 500, 500.0, 500, 250.0, 0, 500, None, None),
            ("K3", 1, -20, -20.0, -20, 250.0, None, -20, None, None),
            ("K5", 0, 0, None, 0, 0.0, 50, -50, -100.0, -100.0),
        ],
    )


def test_tier_boundaries(spark):
    amounts_by_tier = {
        "Non-Donor": ["0"],
        "Under $100": ["-0.01", "0.01", "99.99"],
        "$100 - $499": ["100", "499.99"],
        "$500 - $999": ["500", "999.99"],
        "$1,000 - $4,999": ["1000", "4999.99"],
        "$5,000 - $9,999": ["5000", "9999.99"],
        "$10,000+": ["10000"],
    }
    expected = [
        (Decimal(amount), tier)
        for tier, amounts in amounts_by_tier.items()
        for amount in amounts
    ]
    amounts = table(spark, "amount decimal(18,2), tier string", expected)
    assert_rows_equal(
        amounts.select("amount", giving.giving_tier(col("amount"))), expected
    )


def test_frequency_boundaries(spark):
    expected = [
        (0, "Never Donated"),
        (1, "One-Time Donor"),
        (2, "Occasional Donor"),
        (5, "Occasional Donor"),
        (6, "Regular Donor"),
        (12, "Regular Donor"),
        (13, "Major Donor"),
        (None, "Major Donor"),
    ]
    counts = table(spark, "gifts bigint, category string", expected)
    assert_rows_equal(
        counts.select("gifts", giving.frequency_category(col("gifts"))), expected
    )


def test_null_keys_fail_not_null_check_but_pass_unique_check(spark):
    contacts = create_raw_contacts(spark, "a", "a", "A", None, None)
    assert_rows_equal(check_unique(contacts, "id"), [("a", 2)])
    assert check_not_null(contacts, "id").count() == 2


def test_marts_are_sorted_by_lifetime_value_descending(spark, messy_dir):
    amounts = [
        row.lifetime_giving_amount
        for row in jobs.donor_mart(spark, messy_dir).collect()
    ]
    assert None in amounts
    assert amounts == sorted(
        amounts, key=lambda amount: (amount is None, -(amount or 0))
    )
    values = [
        row.estimated_total_lifetime_value
        for row in jobs.campaign_performance_mart(spark, messy_dir).collect()
    ]
    assert values == sorted(values, reverse=True)


def test_rerun_replaces_marts_and_failed_run_preserves_both(spark, warehouse, raw):
    build.build_warehouse(warehouse, raw, AS_OF)
    test_results = build.build_warehouse(warehouse, raw, AS_OF).collect()
    assert len(test_results) == 12 and all(result.passed for result in test_results)
    assert spark.table("stg_opportunities").count() == len(OPPORTUNITIES)

    failing_raw = {
        **raw,
        "crm_contact": create_raw_contacts(spark, "C1"),
        "crm_campaign": failing(raw["crm_campaign"]),
    }
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        build.build_warehouse(warehouse, failing_raw, AS_OF)
    assert warehouse.read("contact").count() == 6
    assert warehouse.read("campaign_performance").count() == 4


def test_invalid_keys_block_publishing_until_quarantined(spark, warehouse, raw):
    build.publish_if_valid(warehouse, raw, AS_OF)
    contact_rows = [
        ("C1", "Ash"),
        ("C1", "Ash"),
        ("C1", "Ash"),
        ("C2", "Birch"),
        ("C2", None),
        (None, "Cedar"),
    ]
    invalid_raw = {
        **raw,
        "crm_contact": raw_table(spark, "crm_contact", "id lastname", contact_rows),
    }
    with pytest.raises(build.KeyTestFailure, match="stg_contacts unique: 2"):
        build.publish_if_valid(warehouse, invalid_raw, AS_OF)
    assert warehouse.read("contact").count() == 6

    build.publish_if_valid(warehouse, build.quarantine(warehouse, invalid_raw), AS_OF)
    assert_rows_equal(
        warehouse.read("contact").select("contact_id", "lifetime_giving_amount"),
        [("C1", 150)],
    )
    assert_rows_equal(
        build.read_quarantined_rows(warehouse, "crm_contact").select(
            "id", "row_class", "copies"
        ),
        [
            ("C1", "copy", 2),
            ("C2", "conflict", 1),
            ("C2", "conflict", 1),
            (None, "null_key", 1),
        ],
    )
