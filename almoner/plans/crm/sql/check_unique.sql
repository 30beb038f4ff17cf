SELECT id, count(*) AS row_count FROM crm_opportunity WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
