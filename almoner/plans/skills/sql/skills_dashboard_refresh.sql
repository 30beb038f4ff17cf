SELECT skill,
       coalesce(sum(proficiency) FILTER (proficiency >= 1), 0)::BIGINT AS teach_value,
       count(*) FILTER (flag = 1) AS learn_value,
       count(*) FILTER (proficiency >= 1) AS beginners,
       count(*) FILTER (proficiency >= 2) AS intermediates,
       count(*) FILTER (proficiency >= 3) AS advanced,
       count(*) FILTER (proficiency >= 4) AS experts
FROM (FROM $proficiency_cells UNION ALL BY NAME FROM $interest_cells)
GROUP BY skill
