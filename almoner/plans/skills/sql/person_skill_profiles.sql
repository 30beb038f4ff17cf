SELECT person, skill, unnest(generate_series(1, proficiency))::INT AS proficiency
FROM $proficiency_cells
