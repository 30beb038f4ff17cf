"""Datasets for the skills dashboard. Levels are cumulative: an expert also counts as a beginner."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    least,
    lit,
    sort_array,
    struct,
)

from almoner.functions.giving import count_sum
from almoner.functions.text import quoted
from almoner.operators.reshape import union_with_source, union_all
from almoner.plans.skills import sheets
from almoner.session import run_concurrently
from almoner.sources.scratch import materialize
from almoner.sources.tables import literal_table
from almoner.sources.warehouse import Warehouse

LEVELS_TABLE = "skills.proficiency_levels"
INTEREST_TABLE = "skills.interest_flags"
ROSTER_COLUMNS = {1: "beginners", 2: "intermediates", 3: "advanced", 4: "experts"}


def refresh(
    warehouse: Warehouse, proficiency: DataFrame, interest: DataFrame
) -> DataFrame:
    """Overwrite the proficiency and interest tables, and return each skill's supply, demand and roster sizes."""
    levels, flags = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(LEVELS_TABLE, sheets.expand_levels(proficiency)),
        lambda: warehouse.replace(INTEREST_TABLE, interest),
    )
    return (
        union_all(levels, flags)
        .groupBy("skill")
        .agg(
            expr("count_if(proficiency >= 1) AS teach_value"),
            expr("count_if(flag = 1) AS learn_value"),
            *(
                expr(f"count_if(proficiency = {level}) AS {name}")
                for level, name in ROSTER_COLUMNS.items()
            ),
        )
    )


def build_chart_data(
    proficiency: DataFrame, interest: DataFrame, person: str | None, skill: str | None
) -> DataFrame:
    """Compute ``value`` per skill and person for all seven charts. Supply and demand rows have a null person.

    As in the dashboard's selectors, ``person`` filters the profile and ``skill`` filters the four rosters. The
    proficiency cells are scanned once and counted by level, and those counts are reused across charts.
    """
    group_keys = ("skill", "person")
    level_counts = materialize(
        sheets.filter_held_skills(proficiency)
        .groupBy(*group_keys, "proficiency")
        .count()
    )
    profile = (
        filter_person(level_counts, person)
        .groupBy(*group_keys)
        .agg(F.max("proficiency").cast("bigint").alias("value"))
    )
    capacity = teaching_capacity(
        level_counts.selectExpr("skill", "proficiency * count AS proficiency")
    )
    expanded_levels = sheets.expand_levels(
        _cap_proficiency(filter_skill_level(level_counts, skill, None))
    )
    chart_label = sheets.level_label(col("proficiency")).alias("chart")
    rosters = expanded_levels.groupBy(chart_label, *group_keys).agg(
        F.sum("count").alias("value")
    )
    other_charts = {
        "profile": profile,
        "teach": capacity,
        "learn": learning_demand(interest),
    }
    return union_all(rosters, union_with_source(other_charts, "chart"))


def teaching_capacity(cells: DataFrame) -> DataFrame:
    """Return each skill's teaching capacity: the sum of its proficiency levels, not a head count."""
    return (
        sheets.filter_held_skills(cells)
        .groupBy("skill")
        .agg(F.sum("proficiency").alias("value"))
    )


def learning_demand(cells: DataFrame) -> DataFrame:
    """Count the interest flags set for each skill. Skills with no interest are omitted."""
    return (
        sheets.filter_wanted_skills(cells)
        .groupBy("skill")
        .agg(count("*").alias("value"))
    )


def filter_person(cells: DataFrame, person: str | None) -> DataFrame:
    """Return the skills held by ``person``, or by everyone if ``person`` is ``None``."""
    held_skills = sheets.filter_held_skills(cells)
    return (
        held_skills if person is None else held_skills.filter(col("person") == person)
    )


def person_profile(cells: DataFrame, person: str | None = None) -> DataFrame:
    """Return a person's skills, with one row for each level reached."""
    return sheets.expand_levels(filter_person(cells, person)).select(
        "person", "skill", "proficiency"
    )


def filter_skill_level(
    levels: DataFrame, skill: str | None, level: int | None
) -> DataFrame:
    """Filter rows by skill and level. Pass ``None`` to skip either filter."""
    for column, value in (("skill", skill), ("proficiency", level)):
        if value is not None:
            levels = levels.filter(col(column) == value)
    return levels


def with_unit_weight(df: DataFrame) -> DataFrame:
    """Add a constant ``value`` of 1, so that a chart draws every row at the same size."""
    return df.withColumn("value", lit(1))


def skill_roster(
    cells: DataFrame, skill: str | None = None, level: int | None = None
) -> DataFrame:
    """Return one row per proficiency cell and level reached, from 1 to 4."""
    held_skills = sheets.filter_held_skills(cells).filter("skill IS NOT NULL")
    selected_levels = filter_skill_level(
        sheets.expand_levels(_cap_proficiency(held_skills)), skill, level
    )
    level_col = col("proficiency")
    label = sheets.level_label(level_col)
    return with_unit_weight(
        selected_levels.select(
            "skill", level_col.alias("level"), label.alias("level_label"), "person"
        )
    )


def roster_lists(roster: DataFrame) -> DataFrame:
    """Aggregate each roster into a sorted ``people`` array, with each name repeated once per cell.

    Only a count per person is shuffled and collected, regardless of how many duplicate rows a skill has.
    """
    roster_key = ("skill", "level", "level_label")
    person_counts = roster.groupBy(*roster_key, "person").agg(
        F.sum("value").alias("cells")
    )
    rosters = person_counts.groupBy(*roster_key).agg(
        sort_array(collect_list(struct("person", "cells"))).alias("counts"),
        F.sum("cells").alias("roster_size"),
    )
    people_expr = "flatten(transform(counts, entry -> array_repeat(entry.person, int(entry.cells))))"
    return rosters.selectExpr(*roster_key, f"{people_expr} AS people", "roster_size")


def list_people(sheet: DataFrame) -> DataFrame:
    """Return a ``label`` and ``held_cells`` count for every person in the header, including those with no skills."""
    people = literal_table(
        sheet.sparkSession,
        ({"label": name} for name in sheet.columns[1:]),
        "label string",
    )
    held_skills = sheets.filter_held_skills(
        sheets.unpivot_proficiency(sheet)
    ).selectExpr("person AS label", "1 AS held")
    return (
        union_all(people, held_skills)
        .groupBy("label")
        .agg(count_sum("held").alias("held_cells"))
    )


def list_skills(sheet: DataFrame) -> DataFrame:
    """Return each row's skill as ``label`` with its ``held_cells`` count, keeping duplicates and nulls."""
    levels_expr = ", ".join(f"int({quoted(person)})" for person in sheet.columns[1:])
    held_count_expr = f"size(filter(array({levels_expr}), cell -> cell >= 1))"
    return sheet.selectExpr(
        "skill AS label", f"bigint({held_count_expr}) AS held_cells"
    )


def choice_lists(sheet: DataFrame) -> DataFrame:
    """Return the options for the dashboard's person and skill selectors."""
    return union_with_source(
        {"person": list_people(sheet), "skill": list_skills(sheet)}, "kind"
    )


def _cap_proficiency(df: DataFrame) -> DataFrame:
    """Cap ``proficiency`` at ``TOP_LEVEL``."""
    return df.withColumn("proficiency", least("proficiency", lit(sheets.TOP_LEVEL)))
