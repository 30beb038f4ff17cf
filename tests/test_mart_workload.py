"""The marts avoid redundant scans of their raw tables. All rows are synthetic."""

from pathlib import Path

import pytest

from almoner.operators.skew import SMALL_INPUT_SETTING, estimate_input_bytes
from almoner.plans.crm import build, staging
from almoner.plans.crm.campaign_mart import campaign_metrics, campaign_performance
from almoner.plans.crm.donor_mart import build_contact_mart
from almoner.session import session_settings
from almoner.sources.scratch import checkpoint_root
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.datasets import LARGE_INPUT_SETTINGS, raw_table
from tests.test_marts import (
    AS_OF,
    CAMPAIGNS,
    MEMBERS,
    OPPORTUNITIES,
    create_raw_contacts,
)
from tests.workload import measured

ROW_COUNT = 1000


@pytest.fixture
def views(spark, warehouse):
    """Return staging views over stored tables with null and duplicate ids, few responses and one hot donor key."""
    gifts = [
        *OPPORTUNITIES,
        *[(None, "C2", "K1", 1, None, True)] * (ROW_COUNT - len(OPPORTUNITIES)),
    ]
    members = [
        *MEMBERS,
        (None, None, "C1", True),
        *[("CM", "K1", "C1", False)] * (ROW_COUNT - len(MEMBERS) - 1),
    ]
    raw = {
        "crm_contact": create_raw_contacts(
            spark, "C1", "C1", "C2", "C3", "C3", None, None
        ),
        "crm_opportunity": raw_table(
            spark,
            "crm_opportunity",
            "id contactid campaignid amount closedate iswon",
            gifts,
        ),
        "crm_campaign": raw_table(
            spark, "crm_campaign", "id actualcost", [*CAMPAIGNS, ("K1", 200), (None, 1)]
        ),
        "crm_campaign_member": raw_table(
            spark,
            "crm_campaign_member",
            "id campaignid contactid hasresponded",
            members,
        ),
    }
    return {
        view: stage(warehouse.replace(name, raw[name]))
        for name, (view, stage) in build.STAGING_VIEWS.items()
    }


def test_large_campaign_mart_scans_members_once_and_gifts_twice(spark, views):
    inputs = (
        views["stg_campaigns"],
        views["stg_campaign_members"],
        views["stg_opportunities"],
    )
    with session_settings(spark, LARGE_INPUT_SETTINGS), measured(spark) as workload:
        mart = campaign_performance(*inputs).collect()
    assert_rows_equal(mart, campaign_performance(*inputs))
    assert len(mart) == 4 and 3 * ROW_COUNT <= workload.read_rows < 3.1 * ROW_COUNT


@pytest.mark.parametrize("kept", ["true", "false"])
def test_build_cleans_up_scratch_data(spark, warehouse, views, as_if_large, kept):
    scratch_dirs_before = set(Path(checkpoint_root(spark)).glob("step-*"))
    marts = build.stage_marts(
        warehouse, {name: view.filter(kept) for name, view in views.items()}, AS_OF
    )
    assert set(Path(checkpoint_root(spark)).glob("step-*")) == scratch_dirs_before
    assert [warehouse.read_version(mart).count() for mart in marts] == (
        [7, 4] if kept == "true" else [0, 0]
    )


def test_donor_mart_reuses_join_shuffle_to_count_duplicate_ids(views, as_if_large):
    plan = get_physical_plan(
        build_contact_mart(views["stg_contacts"], views["stg_opportunities"], AS_OF)
    )
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        2,
        3,
        1,
    )


@pytest.mark.parametrize(("copies", "nulls"), [(2, 2), (100, 2), (2, 100)])
def test_duplicate_and_null_ids_get_consistent_metrics_and_hot_keys_avoid_window(
    spark, views, as_if_large, copies, nulls
):
    contacts = staging.stage_contacts(
        create_raw_contacts(spark, *["C1"] * copies, *[None] * nulls, "C3", "C3", "")
    )
    mart = build_contact_mart(contacts, views["stg_opportunities"], AS_OF)
    assert ("Window" in get_physical_plan(mart)) == (copies == nulls)
    non_donors = [(contact, 0, 0, 0) for contact in ("C3", "C3", "")]
    assert_rows_equal(
        mart.select(
            "contact_id",
            "lifetime_giving_amount",
            "lifetime_gift_count",
            "campaigns_supported",
        ),
        [("C1", 150 * copies, 2 * copies, 1)] * copies
        + [(None,) * 4] * nulls
        + non_donors,
    )


def test_hot_contact_key_in_large_table_is_salted_despite_few_responses(
    spark, warehouse, views
):
    rows = [(f"CM{i}", "K1", "C1", i < 100) for i in range(ROW_COUNT)]
    members = raw_table(
        spark, "crm_campaign_member", "id campaignid contactid hasresponded", rows
    )
    stored = warehouse.replace("members", members)
    with session_settings(
        spark, {SMALL_INPUT_SETTING: str(estimate_input_bytes(stored))}
    ):
        metrics = campaign_metrics(
            staging.stage_campaign_members(stored), views["stg_opportunities"]
        )
    assert "_salt" in get_physical_plan(metrics)
    assert_rows_equal(metrics, [("K1", 1, 15_000, 10_000)])
