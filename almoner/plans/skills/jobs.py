"""Entry points for the skills dashboard and related reports."""

from pyspark.sql import DataFrame, SparkSession

from almoner.functions.text import quoted
from almoner.operators.reshape import union_with_source, unpivot_matrix
from almoner.plans.skills import dashboard, estimates, matching, sheets
from almoner.plans.skills.sheets import SkillSheets
from almoner.sources.drop_folder import DropFolder
from almoner.sources.tables import source_scan
from almoner.sources.warehouse import Warehouse


def skills_dashboard_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write both sheets in long format, and return each skill's supply, demand and roster sizes."""
    warehouse = warehouse or Warehouse.scratch(spark)
    skill_sheets = SkillSheets(spark, data_dir)
    return dashboard.refresh(warehouse, skill_sheets.proficiency, skill_sheets.interest)


def skill_matrix_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot both sheets into one row per cell."""
    skill_sheets = SkillSheets(spark, data_dir)
    wide_sheets = {
        "proficiency": skill_sheets.proficiency_sheet,
        "interest": skill_sheets.interest_sheet,
    }
    return union_with_source(
        {
            name: unpivot_matrix(df, "person", "value")
            for name, df in wide_sheets.items()
        },
        "sheet",
    )


def wide_sheet_scan(
    spark: SparkSession, data_dir: str, drop_folder: str | None = None
) -> DataFrame:
    """Read the teams' exported sheets, each with its own person columns, into one long-format table."""
    files = (
        DropFolder(spark, drop_folder)
        if drop_folder
        else source_scan(spark, data_dir, "landed_files")
    )
    return sheets.parse_sheet_cells(files)


def sheet_export_charts(
    spark: SparkSession,
    data_dir: str,
    person: str | None = None,
    skill: str | None = None,
    proficiency_csv: str | None = None,
    interest_csv: str | None = None,
    drop_folder: str | None = None,
) -> DataFrame:
    """Build the data for all seven dashboard charts from the teams' exported sheets.

    ``person`` filters the profile and ``skill`` filters the four rosters. Explicit CSV paths override the landed
    sheets and the interest table. A malformed landed sheet is skipped; a malformed file passed by path fails the job.
    """
    if proficiency_csv:
        proficiency = sheets.read_sheet_cells(spark, proficiency_csv, "proficiency")
    else:
        proficiency = wide_sheet_scan(spark, data_dir, drop_folder)
    if interest_csv:
        interest = sheets.read_sheet_cells(spark, interest_csv, "flag")
    else:
        interest = SkillSheets(spark, data_dir).interest
    return dashboard.build_chart_data(proficiency, interest, person, skill)


def person_skill_profiles(
    spark: SparkSession, data_dir: str, person: str | None = None
) -> DataFrame:
    """Return skill profiles with one row per level reached, optionally filtered to one person."""
    sheet = SkillSheets(spark, data_dir).proficiency_sheet
    if person in sheet.columns[1:]:
        # Prune columns before unpivoting; filtering afterwards would still read every person's column.
        sheet = sheet.select("skill", quoted(person))
    return dashboard.person_profile(sheets.unpivot_proficiency(sheet), person)


def skill_rosters(
    spark: SparkSession, data_dir: str, skill: str | None = None
) -> DataFrame:
    """List the people who have reached each level of each skill, optionally filtered to one skill."""
    return dashboard.roster_lists(
        dashboard.skill_roster(SkillSheets(spark, data_dir).proficiency, skill)
    )


def teaching_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the organisation's teaching capacity for each skill."""
    return dashboard.teaching_capacity(SkillSheets(spark, data_dir).proficiency)


def learning_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many people want to learn each skill."""
    return dashboard.learning_demand(SkillSheets(spark, data_dir).interest)


def dashboard_choice_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dashboard's person and skill selector options, each with its ``held_cells`` count."""
    return dashboard.choice_lists(SkillSheets(spark, data_dir).proficiency_sheet)


def mentor_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best mentor for everyone who wants to learn a skill."""
    skill_sheets = SkillSheets(spark, data_dir)
    return matching.find_best_mentors(skill_sheets.proficiency, skill_sheets.interest)


def skill_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the skill names that differ from their canonical spelling only in case or whitespace."""
    skill_sheets = SkillSheets(spark, data_dir)
    return matching.find_spelling_variants(
        skill_sheets.proficiency_sheet, skill_sheets.interest_sheet
    )


def skill_cover_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small team that covers every wanted skill with at least one teacher."""
    skill_sheets = SkillSheets(spark, data_dir)
    return matching.select_covering_team(
        skill_sheets.proficiency, skill_sheets.interest
    )


def skill_level_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing proficiency levels, plus a held-out set for validation."""
    return estimates.estimate_levels(SkillSheets(spark, data_dir).proficiency_sheet)
