"""Tests for the seven dashboard charts, built from landed sheets or two CSV files. All names are fictional."""

import pytest

from almoner.plans.skills.jobs import sheet_export_charts
from almoner.session import STEP_FAILURES
from almoner.sources.csv_files import MALFORMED_MESSAGE
from tests.comparison import assert_rows_equal
from tests.datasets import landed_files, table, write_tables

PROFICIENCY = 'Topic,Bo,"Ash, Cy",Bo\nSQL, 2 ,7,1\n,1,0,2.0\nR,-1,,x\n'
INTEREST = "Skill,Bo,Bo\nR,1,1\nSQL,2,0\n"

LEVELS = ("Beginner", "Intermediate", "Advanced", "Expert")
TOTALS = [("teach", "SQL", None, 10), ("teach", None, None, 1), ("learn", "R", None, 2)]
BO_PROFILE = [("profile", "SQL", "Bo", 2), ("profile", None, "Bo", 1)]
SQL_ROSTERS = [("Beginner", "SQL", "Bo", 2), ("Intermediate", "SQL", "Bo", 1)]
SQL_ROSTERS += [(level, "SQL", "Ash, Cy", 1) for level in LEVELS]
ALL_CHART_ROWS = [
    *TOTALS,
    *BO_PROFILE,
    *SQL_ROSTERS,
    ("profile", "SQL", "Ash, Cy", 7),
    ("Beginner", None, "Bo", 1),
]


@pytest.fixture
def exports(tmp_path):
    paths = {
        "proficiency_csv": tmp_path / "levels.csv",
        "interest_csv": tmp_path / "wishes.csv",
    }
    for path, content in zip(paths.values(), (PROFICIENCY, INTEREST)):
        path.write_text(content)
    return {option: str(path) for option, path in paths.items()}


def test_builds_charts_from_landed_sheets_and_skips_malformed_files(spark, tmp_path):
    files = {
        "skills_data.csv": PROFICIENCY,
        "skills_cut.csv": "Skill,Bo\nR,4\nSQL\n",
        "Skills_x.csv": "Skill,Bo\nR,4",
    }
    interest_df = table(
        spark, "skill string, bo int, cy int", [("R", 1, 1), ("SQL", 2, None)]
    )
    data_dir = write_tables(
        tmp_path, landed_files=landed_files(spark, files), skill_interest=interest_df
    )
    assert_rows_equal(sheet_export_charts(spark, data_dir), ALL_CHART_ROWS)


def test_builds_same_charts_from_csv_exports(spark, tmp_path, exports):
    assert_rows_equal(
        sheet_export_charts(spark, str(tmp_path), **exports), ALL_CHART_ROWS
    )


def test_filters_profile_by_person_and_rosters_by_skill(spark, tmp_path, exports):
    charts_df = sheet_export_charts(
        spark, str(tmp_path), person="Bo", skill="SQL", **exports
    )
    assert_rows_equal(charts_df, [*TOTALS, *BO_PROFILE, *SQL_ROSTERS])


def test_csv_export_with_unclosed_quote_fails_job(spark, tmp_path, exports):
    (tmp_path / "levels.csv").write_text('Skill,Bo\nR,"4\n')
    with pytest.raises(STEP_FAILURES, match=MALFORMED_MESSAGE):
        sheet_export_charts(spark, str(tmp_path), **exports).collect()
