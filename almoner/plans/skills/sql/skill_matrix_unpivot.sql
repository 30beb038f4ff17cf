SELECT 'proficiency' AS sheet, skill, person, proficiency AS value FROM $proficiency_cells
UNION ALL
SELECT 'interest', skill, person, flag FROM $interest_cells
