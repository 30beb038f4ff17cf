FROM $proficiency_cells
UNION ALL
SELECT skill, person, unnest(range(1, proficiency))::INT FROM $proficiency_cells
