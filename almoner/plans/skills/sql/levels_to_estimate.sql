SELECT skill, person, max(proficiency) FILTER (proficiency BETWEEN 0 AND 4) AS known_level
FROM $proficiency_cells
WHERE skill IS NOT NULL
GROUP BY skill, person
HAVING known_level IS NULL OR (length(skill) + length(person)) % 10 = 0
