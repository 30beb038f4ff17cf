SELECT skill, count(*) AS value FROM $interest_cells WHERE flag = 1 GROUP BY skill
