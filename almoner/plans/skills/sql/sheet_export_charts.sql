WITH cells AS (FROM $wide_sheet_scan WHERE proficiency >= 1)
SELECT 'profile' AS chart, skill, person, max(proficiency)::BIGINT AS value FROM cells GROUP BY skill, person
UNION ALL
SELECT label, skill, person, count(*)
FROM cells
JOIN (VALUES (1, 'Beginner'), (2, 'Intermediate'), (3, 'Advanced'), (4, 'Expert')) levels (level, label)
    ON proficiency >= level
GROUP BY ALL
UNION ALL
SELECT 'teach', skill, NULL, sum(proficiency)::BIGINT FROM cells GROUP BY skill
UNION ALL
SELECT 'learn', skill, NULL, value FROM $learning_demand
