WITH levels AS (
    SELECT skill, person, least(max(proficiency), 4) AS level
    FROM $proficiency_cells
    WHERE proficiency > 0
    GROUP BY skill, person
),
wishes AS (
    SELECT DISTINCT skill, person AS learner, coalesce(level, 0) AS learner_level
    FROM $interest_cells LEFT JOIN levels USING (skill, person)
    WHERE flag = 1 AND skill IS NOT NULL
)
SELECT wishes.*, count(person) AS mentor_count,
       first(person ORDER BY level DESC, person) AS best_mentor, max(level) AS mentor_level
FROM wishes LEFT JOIN levels ON levels.skill = wishes.skill AND level > learner_level
GROUP BY ALL
