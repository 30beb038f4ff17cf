SELECT skill, level::INT AS level, ['Beginner', 'Intermediate', 'Advanced', 'Expert'][level] AS level_label,
       person, 1 AS value
FROM $proficiency_cells JOIN generate_series(1, 4) AS levels(level) ON proficiency >= level
WHERE skill IS NOT NULL
