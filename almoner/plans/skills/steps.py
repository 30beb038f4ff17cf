"""Entry points for individual steps of the skills dashboard, used to trace a chart back to its source cells."""

from pyspark.sql import DataFrame, SparkSession

from almoner.plans.skills import dashboard, sheets
from almoner.plans.skills.sheets import SkillSheets


def held_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the proficiency cells at beginner level or above."""
    return sheets.filter_held_skills(SkillSheets(spark, data_dir).proficiency)


def wanted_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the interest cells where the person wants to learn the skill."""
    return sheets.filter_wanted_skills(SkillSheets(spark, data_dir).interest)


def expand_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every proficiency cell, with an additional row for each lower level that it implies."""
    return sheets.expand_levels(SkillSheets(spark, data_dir).proficiency)


def list_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the people in the proficiency sheet, with the number of skills that each holds."""
    return dashboard.list_people(SkillSheets(spark, data_dir).proficiency_sheet)


def list_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows of the proficiency sheet, with the number of people who hold each skill."""
    return dashboard.list_skills(SkillSheets(spark, data_dir).proficiency_sheet)


def skill_roster(
    spark: SparkSession,
    data_dir: str,
    skill: str | None = None,
    level: int | None = None,
) -> DataFrame:
    """Return one equally weighted row per skill, person and level reached, for use in a bubble chart."""
    return dashboard.skill_roster(
        SkillSheets(spark, data_dir).proficiency, skill, level
    )
