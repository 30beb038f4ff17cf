"""Tests for report jobs using small synthetic inputs and hand-calculated expected results."""

import json
from datetime import date

import pytest

from almoner.jobs import all_jobs
from tests.comparison import assert_rows_equal
from tests.datasets import raw_table, table, write_tables


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on raw tables, each passed as ``(populated_columns, *rows)``."""

    def run_job(job_name, **tables):
        dfs = {
            name: raw_table(spark, name, columns, rows)
            for name, (columns, *rows) in tables.items()
        }
        return all_jobs()[job_name](spark, write_tables(tmp_path, **dfs))

    return run_job


def make_won_opportunities(columns, *rows):
    return f"{columns} iswon", *((*row, True) for row in rows)


def account_files(*contents):
    rows = [
        (i, f"account_AA_{i}.csv", f"2024-01-0{i}T00:00:00", content)
        for i, content in enumerate(contents, 1)
    ]
    roster = ("account_code client_code exported", ("AA", "north", True))
    return {
        "landed_files": ("file_id file_name landed_at content", *rows),
        "account_roster": roster,
    }


def make_status_feed(*fetches):
    rows = [
        (fetch_id, "north", "station_status", *fetch)
        for fetch_id, fetch in enumerate(fetches)
    ]
    return "fetch_id area object_name fetched_at body", *rows


def status(last_updated, *readings):
    stations = [
        {"station_id": "s", "last_reported": time, "num_bikes_available": bikes}
        for time, bikes in readings
    ]
    return json.dumps({"last_updated": last_updated, "data": {"stations": stations}})


def test_payback_date_reflects_same_day_refunds_but_not_later_refunds(report):
    campaigns = (
        "id startdate actualcost",
        ("a", "2024-01-01", 100),
        ("b", "2024-01-01", 100),
        ("free", None, 0),
    )
    gifts = make_won_opportunities(
        "campaignid closedate amount",
        *[
            ("a", "2024-01-05", 60),
            ("a", "2024-01-11", 40),
            ("a", "2024-02-01", -70),
            ("a", None, 500),
        ],
        *[("b", "2024-01-05", 150), ("b", "2024-01-05", -51)],
    )
    result_df = report(
        "campaign_payback", crm_campaign=campaigns, crm_opportunity=gifts
    )
    assert_rows_equal(
        result_df, [("a", 100, 30, date(2024, 1, 11), 10), ("b", 100, 99, None, None)]
    )


def test_funnel_counts_distinct_contacts_and_only_donors_who_responded(report):
    members = [
        ("ann", True),
        ("ann", False),
        ("bob", True),
        ("cy", False),
        ("di", None),
        (None, True),
    ]
    result_df = report(
        "campaign_response_funnel",
        crm_campaign=("id", ("a",), ("a",), ("idle",)),
        crm_campaign_member=(
            "campaignid contactid hasresponded",
            *(("a", *member) for member in members),
        ),
        crm_opportunity=make_won_opportunities(
            "campaignid contactid",
            ("a", "ann"),
            ("a", "ann"),
            ("a", "cy"),
            ("idle", "bob"),
        ),
    )
    assert_rows_equal(
        result_df, [("a", 4, 2, 1, 0.5, 0.5), ("idle", 0, 0, 0, None, None)]
    )


def test_first_gift_is_selected_by_earliest_date_then_lowest_id(report):
    gifts = make_won_opportunities(
        "contactid id campaignid closedate amount",
        *[
            ("ann", "2", "a", "2020-01-01", 1),
            ("ann", "1", "b", "2020-01-01", 2),
            ("ann", "0", "c", None, 4),
        ],
        *[("bob", "3", "b", "2021-01-01", None), ("cy", "4", None, "2021-01-01", 9)],
    )
    assert_rows_equal(
        report("first_gift_acquisition", crm_opportunity=gifts),
        [("b", 2, 1, 7, 3.5), (None, 1, 0, 9, 9.0)],
    )


def test_last_touch_uses_inclusive_90_day_lookback_and_breaks_ties_by_lowest_campaign_id(
    report,
):
    responses = [
        ("b", "2024-01-01"),
        ("a", "2024-01-01"),
        ("a", "2024-01-01"),
        ("older", "2023-12-31"),
    ]
    members = (
        "campaignid firstrespondeddate contactid hasresponded",
        *((*row, "ann", True) for row in responses),
    )
    rows = [
        ("2024-01-01", 1, "a"),
        ("2024-03-31", 10, "b"),
        ("2024-04-01", 100, "a"),
        ("2023-12-30", 1000, None),
    ]
    gifts = make_won_opportunities(
        "closedate amount campaignid contactid", *((*row, "ann") for row in rows)
    )
    result_df = report(
        "last_touch_attribution", crm_campaign_member=members, crm_opportunity=gifts
    )
    assert_rows_equal(result_df, [("a", 2, 11, 1), (None, 2, 1100, 0)])


def test_shared_credit_sums_to_total_responder_giving(report):
    responses = [("a", "ann"), ("a", "ann"), ("b", "ann"), ("b", "bob"), ("c", "cy")]
    result_df = report(
        "shared_credit_attribution",
        crm_campaign_member=(
            "campaignid contactid hasresponded",
            *((*row, True) for row in responses),
        ),
        crm_opportunity=make_won_opportunities(
            "contactid amount", ("ann", 60), ("ann", 40), ("bob", 7)
        ),
    )
    assert_rows_equal(
        result_df, [("a", 1, 0, 100, 50.0), ("b", 2, 1, 107, 57.0), ("c", 1, 1, 0, 0.0)]
    )


def test_retention_across_gap_years(report):
    donor_years = [
        ("ann", 2018),
        ("bob", 2018),
        ("ann", 2019),
        ("ann", 2019),
        ("bob", 2022),
        ("cy", 2022),
        ("di", 2025),
    ]
    gifts = make_won_opportunities(
        "contactid closedate",
        *((donor, f"{year}-06-01") for donor, year in donor_years),
    )
    expected = [
        (2018, 2, 2, 0, 0, 0, None),
        (2019, 1, 0, 1, 0, 1, 0.5),
        (2020, 0, 0, 0, 0, 1, 0.0),
        (2022, 2, 1, 0, 1, 0, None),
        (2023, 0, 0, 0, 0, 2, 0.0),
    ]
    assert_rows_equal(
        report("donor_retention_by_year", crm_opportunity=gifts), expected
    )


def test_cohort_value_carries_forward_through_year_without_gifts(report):
    rows = [
        ("ann", "2022-01-01", 30),
        ("bob", "2022-12-31", None),
        ("ann", "2024-12-31", -10),
    ]
    result_df = report(
        "donor_cohort_value",
        crm_opportunity=make_won_opportunities("contactid closedate amount", *rows),
    )
    assert_rows_equal(
        result_df,
        [
            (2022, 0, 2, 2, 30, 15.0),
            (2022, 1, 2, 0, 0, 15.0),
            (2022, 2, 2, 1, -10, 10.0),
        ],
    )


def test_lapsed_donor_list_counts_solicitations_after_last_gift(report):
    gifts = make_won_opportunities(
        "contactid closedate amount",
        *[
            ("ann", "2023-12-31", 5),
            ("ann", "2023-12-31", 6),
            ("ann", "2020-01-01", 9),
            ("ann", "2025-01-01", 99),
        ],
        *[
            ("bob", "2022-12-31", None),
            ("cy", "2024-01-01", 1),
            ("stranger", "2023-01-01", 1),
        ],
    )
    solicitations = [
        ("same day", "2023-12-31T23:59:59"),
        ("next", "2024-01-01T00:00:00"),
        ("next", "2024-02-01T00:00:00"),
    ]
    result_df = report(
        "lapsed_donor_list",
        crm_contact=("id", ("ann",), ("ann",), ("bob",), ("cy",)),
        crm_opportunity=gifts,
        crm_campaign_member=(
            "campaignid createddate contactid",
            *((*row, "ann") for row in solicitations),
        ),
    )
    expected = [
        ("ann", date(2023, 12, 31), "last_year", 11, 20, 1),
        ("bob", date(2022, 12, 31), "earlier", 0, 0, 0),
    ]
    assert_rows_equal(result_df, expected)


def test_trailing_12_month_window_counts_months_without_gifts(report):
    rows = [
        ("ann", "2023-01-31", 1),
        ("bob", "2023-12-01", 10),
        ("bob", "2024-01-01", 100),
        (None, "2024-01-09", 200),
    ]
    expected = [
        (None, date(2023, 1, 1), 1, 1, 1, None, 1, 1),
        (None, date(2023, 12, 1), 1, 1, 10, None, 11, 2),
        (None, date(2024, 1, 1), 2, 1, 300, 1, 310, 1),
    ]
    assert_rows_equal(
        report(
            "monthly_giving_trend",
            crm_opportunity=make_won_opportunities("contactid closedate amount", *rows),
        ),
        expected,
    )


def test_tier_history_tracks_downgrade_and_return_to_previous_tier(report):
    days = [date(2024, 1, day) for day in range(1, 5)]
    amounts = [
        (days[0], 100),
        (days[1], 900),
        (days[1], -850),
        (days[2], -51),
        (days[3], 1),
    ]
    gifts = make_won_opportunities(
        "closedate amount contactid", *((*row, "ann") for row in amounts)
    )
    expected = [
        ("ann", days[0], days[2], "$100 - $499", None, 100),
        ("ann", days[2], days[3], "Under $100", "$100 - $499", 99),
        ("ann", days[3], None, "$100 - $499", "Under $100", 100),
    ]
    assert_rows_equal(report("donor_tier_history", crm_opportunity=gifts), expected)


def test_schema_drift_skips_files_without_valid_header(report):
    result_df = report(
        "account_schema_drift",
        **account_files("a,b\n", "a,b\n1\n", "", '"open', "b,a\n", "b,c,B\n"),
    )
    assert_rows_equal(
        result_df, [("AA", 5, 2, [], [], True), ("AA", 6, 5, ["B", "c"], ["a"], False)]
    )


def test_feed_health_detects_repeated_snapshot_across_days(report):
    feed = make_status_feed(
        ("1970-01-01T00:02:00.9", status(100, (1, 1), (1, 1))),
        ("1970-01-01T00:03:00", status(175)),
        ("1970-01-01T23:00:00", status(1)[:-1]),
        ("1970-01-01T23:00:00", None),
        ("1970-01-02T00:00:00", status(100, (1, 1))),
    )
    result_df = report("station_feed_health", station_feed=feed).drop(
        "area", "object_name"
    )
    assert_rows_equal(
        result_df,
        [
            (date(1970, 1, 1), 4, 2, 1, 0, 2, 20),
            (date(1970, 1, 2), 1, 0, 0, 1, 1, 86300),
        ],
    )


def test_daily_flow_assigns_overnight_change_to_next_day_and_applies_corrections(
    report,
):
    bodies = status(
        1, (100, 5), (86399, 99), (86400, 2), (86500, -1), (86600, 3)
    ), status(2, (86399, 8))
    result_df = report(
        "station_daily_flow",
        station_feed=make_status_feed(*((None, body) for body in bodies)),
    )
    assert_rows_equal(
        result_df,
        [
            ("s", date(1970, 1, 1), 2, 3, 0, 5, 8),
            ("s", date(1970, 1, 2), 2, 1, 6, 2, 3),
        ],
    )


def test_crm_value_checks_count_failures_per_rule(report):
    gifts = [
        (None, "1900-01-01", "Posted"),
        (1, "2025-01-01", "Pledged"),
        (1, "2024-12-31", "Closed Won"),
    ]
    members = [
        (True, "2024-01-01", "2024-01-01T09:00:00"),
        (False, "2023-12-31", "2024-01-01T09:00:00"),
    ]
    result_df = report(
        "crm_value_checks",
        crm_opportunity=make_won_opportunities("amount closedate stagename", *gifts),
        crm_campaign=("actualcost startdate enddate", (0, "2024-01-02", "2024-01-01")),
        crm_campaign_member=("hasresponded firstrespondeddate createddate", *members),
    )
    assert {row.rule: row.failures for row in result_df.collect()} == {
        "gift_without_amount": 1,
        "gift_without_date": 0,
        "gift_date_implausible": 2,
        "stage_contradicts_won": 1,
        "negative_cost": 0,
        "ends_before_start": 1,
        "date_contradicts_response": 1,
        "responded_before_added": 1,
    }


def test_duplicate_gift_candidates_detects_gift_entered_three_times(report):
    rows = [
        ("1", "ann", 5),
        ("1", "ann", 5),
        ("2", "ann", 5),
        ("3", "ann", 6),
        ("4", None, 5),
        ("5", None, 5),
    ]
    gifts = make_won_opportunities(
        "id contactid amount closedate", *((*row, "2024-01-01") for row in rows)
    )
    result_df = report("duplicate_gift_candidates", crm_opportunity=gifts)
    assert_rows_equal(result_df, [("ann", date(2024, 1, 1), 5, 3, "1", "2", 10)])


def test_merged_contact_uses_latest_available_value_per_attribute(report):
    contacts = (
        "id lastname email phone mailingcity mailingpostalcode createddate",
        (
            "1",
            "Old",
            "ann@mail.example",
            "555-010-0000",
            "Oldtown",
            "11111",
            "2020-01-01T00:00:00",
        ),
        (
            "2",
            "New",
            " Ann@mail.example",
            "n/a",
            "Halfway",
            None,
            "2021-01-01T00:00:00",
        ),
    )
    result_df = report(
        "merged_contacts",
        crm_contact=contacts,
        crm_opportunity=make_won_opportunities("contactid amount", ("1", 3), ("2", 4)),
    )
    assert_rows_equal(
        result_df,
        [
            (
                "1",
                None,
                "New",
                "ann@mail.example",
                "5550100000",
                "Oldtown",
                None,
                "11111",
                None,
                2,
                7,
            )
        ],
    )


def test_spelling_variant_maps_to_most_frequent_spelling(spark, tmp_path):
    sheets = {
        "skill_proficiency": ["SQL", "sql ", "R"],
        "skill_interest": ["SQL", "r", "Maps"],
    }
    dfs = {
        name: table(spark, "skill string, ann int", zip(skills, range(3)))
        for name, skills in sheets.items()
    }
    result_df = all_jobs()["skill_spelling_variants"](
        spark, write_tables(tmp_path, **dfs)
    )
    assert_rows_equal(result_df, [("sql ", "SQL", 1), ("r", "R", 1)])


def test_account_value_checks_count_invalid_values_in_parseable_files(report):
    csv_text = 'record_id,email,gift_date,amount\n1,a@mail.example,2024-02-29,-1.50\n,n/a,2023-02-29,"1,5"\n3,,2024,\n'
    result_rows = report(
        "account_value_checks", **account_files(csv_text, "amount\nmalformed,file\n")
    ).collect()
    expected = {
        "no_record_id": 1,
        "email_unusable": 1,
        "date_unreadable": 2,
        "amount_unreadable": 1,
    }
    assert {row.rule: row.failures for row in result_rows} == expected


def test_month_end_totals_reflect_updates_and_deletes(report):
    rows = [
        (1, 1, 10, False, "01-05"),
        (4, 2, 5, False, "01-31"),
        (2, 1, 30, False, "03-01"),
        (3, 2, 5, True, "03-02"),
    ]
    changes = ((*row, f"2024-{day}T00:00:00", "north") for *row, day in rows)
    columns = "change_id record_id amount is_deleted updated_at client_code"
    result_df = report("client_month_end_totals", client_records=(columns, *changes))
    assert_rows_equal(
        result_df,
        [
            ("north", date(2024, 1, 31), 2, 15, 2, 15),
            ("north", date(2024, 3, 31), -1, 15, 1, 30),
        ],
    )
