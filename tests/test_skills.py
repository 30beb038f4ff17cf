"""Tests for the skills dashboard using hand-calculated expected results."""

import pytest

from almoner.plans.skills import dashboard, jobs, matching, sheets
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.datasets import table

SHEET_SCHEMA = "skill string, Ana int, `B. Lee` int, Cy bigint"


@pytest.fixture
def proficiency(spark):
    return sheets.unpivot_proficiency(
        table(spark, SHEET_SCHEMA, [("SQL", 4, 2, 0), ("R", 1, 0, 3), ("Go", 0, 0, 0)])
    )


@pytest.fixture
def interest(spark):
    return sheets.unpivot_interest(
        table(
            spark, SHEET_SCHEMA, [("SQL", 0, None, 1), ("R", 0, 2, 0), ("Go", 1, 1, 1)]
        )
    )


def test_person_profile_has_one_row_per_level_reached(proficiency):
    profile_df = dashboard.person_profile(proficiency, "Ana").drop("person")
    assert_rows_equal(
        profile_df, [("SQL", 1), ("SQL", 2), ("SQL", 3), ("SQL", 4), ("R", 1)]
    )


def test_teaching_capacity_sums_levels_and_learning_demand_counts_people(
    proficiency, interest
):
    assert_rows_equal(dashboard.teaching_capacity(proficiency), [("SQL", 6), ("R", 4)])
    assert_rows_equal(dashboard.learning_demand(interest), [("Go", 3), ("SQL", 1)])


def test_roster_includes_people_at_or_above_each_level(proficiency):
    rosters_df = dashboard.roster_lists(
        dashboard.skill_roster(proficiency, "SQL")
    ).select("level_label", "people")
    people = ["Ana", "B. Lee"]
    assert_rows_equal(
        rosters_df,
        [
            ("Beginner", people),
            ("Intermediate", people),
            ("Advanced", ["Ana"]),
            ("Expert", ["Ana"]),
        ],
    )
    assert_rows_equal(
        dashboard.skill_roster(proficiency, "R", 2), [("R", 2, "Intermediate", "Cy", 1)]
    )


def test_refresh_persists_all_cells_and_is_idempotent(warehouse, proficiency, interest):
    for _ in range(2):
        summary_df = dashboard.refresh(warehouse, proficiency, interest)
    assert_rows_equal(
        summary_df,
        [("SQL", 6, 1, 2, 2, 1, 1), ("R", 4, 0, 2, 1, 1, 0), ("Go", 0, 3, 0, 0, 0, 0)],
    )
    assert warehouse.read(dashboard.LEVELS_TABLE).count() == 15
    assert warehouse.read(dashboard.INTEREST_TABLE).count() == 9


def test_find_best_mentors_keeps_unmatched_learners(proficiency, interest):
    unmatched_rows = [
        ("Go", learner, 0, 0, None, None) for learner in ("Ana", "B. Lee", "Cy")
    ]
    assert_rows_equal(
        matching.find_best_mentors(proficiency, interest),
        [("SQL", "Cy", 0, 2, "Ana", 4), *unmatched_rows],
    )


def test_single_person_profile_prunes_other_person_columns(spark, tiny_dir):
    all_profiles_df = jobs.person_skill_profiles(spark, tiny_dir)
    person = all_profiles_df.first().person
    profile_df = jobs.person_skill_profiles(spark, tiny_dir, person)
    assert_rows_equal(
        profile_df, all_profiles_df.filter(all_profiles_df.person == person)
    )
    assert f"struct<skill:string,{person}:int>" in get_physical_plan(profile_df)
    assert jobs.person_skill_profiles(spark, tiny_dir, "nobody").isEmpty()
