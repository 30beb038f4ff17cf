"""Match teachers with learners.

The sheets grow by adding skill rows, while the number of people is fixed by the header. Each skill's group of
people is therefore always small.
"""

from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lower,
    regexp_replace,
    size,
    sort_array,
)

from almoner.operators.reshape import union_all
from almoner.operators.skew import salted_join
from almoner.plans.skills.sheets import (
    TOP_LEVEL,
    filter_held_skills,
    filter_wanted_skills,
)
from almoner.sources.scratch import materialize
from almoner.sources.tables import literal_array, literal_table

TEACHING_LEVEL = 3
TEAM_SCHEMA = "pick_no int, person string, new_skills bigint, covered_skills bigint"

# One pass over the skills collects at most 2^10 counts per person and supports up to 11 greedy picks.
SHORTLIST_SIZE = 10


def find_best_mentors(proficiency: DataFrame, interest: DataFrame) -> DataFrame:
    """For each learner and wanted skill, count the people at a higher level and return the most proficient one."""
    cells = union_all(
        filter_held_skills(proficiency), filter_wanted_skills(interest)
    ).filter("skill IS NOT NULL")
    person_levels = cells.groupBy("skill", "person").agg(
        expr(f"least(coalesce(max(proficiency), 0), {TOP_LEVEL}) AS level"),
        expr("count(flag) > 0 AS learns"),
    )
    learner_expr = "if(learns, struct(person AS learner, level AS learner_level), NULL)"
    skills = person_levels.groupBy("skill").agg(
        collect_list("level").alias("levels"),
        expr("min_by(struct(person, level), struct(-level, person)) AS best"),
        expr(f"collect_list({learner_expr}) AS learners"),
    )
    return skills.selectExpr("skill", "levels", "best", "inline(learners)").selectExpr(
        "skill",
        "learner",
        "learner_level",
        "bigint(size(filter(levels, level -> level > learner_level))) AS mentor_count",
        "if(best.level > learner_level, best.person, NULL) AS best_mentor",
        "if(best.level > learner_level, best.level, NULL) AS mentor_level",
    )


def find_spelling_variants(
    proficiency_sheet: DataFrame, interest_sheet: DataFrame
) -> DataFrame:
    """Find skill names that differ from their canonical (most frequent) spelling only in case or whitespace.

    Skills are matched exactly everywhere else, so a variant splits a chart or causes a missed mentor match.
    Frequency ties are broken in favour of the proficiency sheet's spelling.
    """
    skill_rows = union_all(
        proficiency_sheet.selectExpr("skill", "true AS taught"),
        interest_sheet.select("skill"),
    )
    spellings = skill_rows.groupBy("skill").agg(
        count("*").alias("row_count"), count("taught").alias("taught")
    )
    spellings = spellings.withColumn(
        "plain", lower(regexp_replace("skill", r"[ \t\r\n]", ""))
    )
    canonical_expr = expr("min_by(skill, (-row_count, -taught, length(skill), skill))")
    canonical_spellings = spellings.groupBy("plain").agg(canonical_expr.alias("usual"))
    variants = salted_join(spellings, canonical_spellings, ["plain"]).filter(
        "skill <> usual"
    )
    return variants.selectExpr("skill", "usual AS usual_spelling", "row_count")


def select_covering_team(proficiency: DataFrame, interest: DataFrame) -> DataFrame:
    """Select a team by greedy set cover, repeatedly picking the person who can teach the most uncovered wanted skills.

    To avoid one pass per pick, each person's uncovered skills are counted by which shortlisted candidates can also
    teach them. These counts give everyone's exact marginal gain as long as picks come from the shortlist.
    """
    teacher_sets = materialize(_count_skills_by_teacher_set(proficiency, interest))
    team: dict[str, int] = {}
    shortlist: list[str] = []
    uncovered_counts = _count_uncovered_skills(teacher_sets, [], shortlist)
    while gains := _rank_marginal_gains(uncovered_counts):
        (person, new_skill_count), *runners_up = gains
        team[person] = new_skill_count
        if person in shortlist:
            uncovered_counts = [
                row for row in uncovered_counts if person not in row.shortlisted
            ]
        else:
            shortlist = [name for name, _ in runners_up[:SHORTLIST_SIZE]]
            uncovered_counts = _count_uncovered_skills(
                teacher_sets, list(team), shortlist
            )
    team_rows = (
        {
            "pick_no": pick_no,
            "person": person,
            "new_skills": team[person],
            "covered_skills": covered_count,
        }
        for pick_no, (person, covered_count) in enumerate(
            zip(team, accumulate(team.values())), start=1
        )
    )
    return literal_table(proficiency.sparkSession, team_rows, TEAM_SCHEMA)


def _count_skills_by_teacher_set(
    proficiency: DataFrame, interest: DataFrame
) -> DataFrame:
    """Count wanted skills, grouped by the set of people who can teach them."""
    teachers = proficiency.filter(col("proficiency") >= TEACHING_LEVEL).select(
        "skill", "person"
    )
    cells = union_all(
        teachers, filter_wanted_skills(interest).select("skill", "flag")
    ).filter("skill IS NOT NULL")
    skills = cells.groupBy("skill").agg(
        sort_array(collect_set("person")).alias("teachers"),
        count("flag").alias("wishes"),
    )
    return (
        skills.filter("wishes > 0").groupBy("teachers").agg(count("*").alias("skills"))
    )


def _count_uncovered_skills(
    teacher_sets: DataFrame, team: list[str], shortlist: list[str]
) -> list[Row]:
    def intersect_teachers(people: list[str]) -> Column:
        return array_intersect("teachers", literal_array(people, "string"))

    uncovered = teacher_sets.filter(size(intersect_teachers(team)) == 0).withColumn(
        "shortlisted", intersect_teachers(shortlist)
    )
    candidates = uncovered.withColumn("person", explode("teachers"))
    return (
        candidates.groupBy("shortlisted", "person")
        .agg(F.sum("skills").alias("skills"))
        .collect()
    )


def _rank_marginal_gains(uncovered_counts: list[Row]) -> list[tuple[str, int]]:
    """Rank people by the number of uncovered skills they would add, descending, with ties broken by name."""
    gains: Counter[str] = Counter()
    for _, person, skill_count in uncovered_counts:
        gains[person] += skill_count
    return sorted(gains.items(), key=lambda item: (-item[1], item[0]))
