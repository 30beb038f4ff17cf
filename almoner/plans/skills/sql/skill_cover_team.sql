WITH RECURSIVE teachable AS (
    SELECT skill, list(DISTINCT person) AS teachers
    FROM $proficiency_cells
    WHERE proficiency >= 3 AND skill IN (SELECT skill FROM $interest_cells WHERE flag = 1)
    GROUP BY skill
),
picks(team, new_skills, covered_skills) AS (
    SELECT []::VARCHAR[], 0::BIGINT, 0::BIGINT
    UNION ALL (
        SELECT list_append(team, person), count(*), covered_skills + count(*)
        FROM picks JOIN (SELECT teachers, unnest(teachers) AS person FROM teachable) ON NOT list_has_any(teachers, team)
        GROUP BY team, covered_skills, person
        QUALIFY row_number() OVER (ORDER BY count(*) DESC, person) = 1
    )
)
SELECT len(team)::INT AS pick_no, team[-1] AS person, new_skills, covered_skills FROM picks WHERE len(team) > 0
