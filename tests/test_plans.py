"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from almoner.jobs import all_jobs
from tests.comparison import get_physical_plan

JOBS = all_jobs()


def test_gift_totals_use_column_pruning_and_predicate_pushdown(spark, tiny_dir):
    plan = get_physical_plan(JOBS["average_lifetime_value"](spark, tiny_dir))
    assert (
        "ReadSchema: struct<contactid:string,amount:decimal(18,2),iswon:boolean>"
        in plan
    )
    assert "EqualTo(iswon,true)" in plan


def test_file_selection_prunes_content_column(spark, tiny_dir):
    plan = get_physical_plan(JOBS["account_file_selection"](spark, tiny_dir))
    assert "ReadSchema: struct<file_id:bigint,file_name:string>" in plan


def test_top_donors_applies_window_group_limit_before_shuffle(spark, tiny_dir):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_physical_plan(JOBS["top_donors_by_state"](spark, tiny_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [
        "account_csv_values",
        "account_file_selection",
        "csv_bad_line_report",
        "person_skill_profiles",
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, tiny_dir, job):
    assert "Exchange" not in get_physical_plan(JOBS[job](spark, tiny_dir))


@pytest.mark.parametrize(
    ("job", "parser"),
    [
        ("account_csv_values", "regexp_extract_all(content"),
        ("prospect_contact_match", "regexp_extract_all(content"),
        ("station_daily_flow", "parseJson("),
        ("station_feed_health", "parseJson("),
    ],
)
def test_raw_text_is_parsed_once(spark, tiny_dir, job, parser):
    assert get_physical_plan(JOBS[job](spark, tiny_dir)).count(parser) == 1
