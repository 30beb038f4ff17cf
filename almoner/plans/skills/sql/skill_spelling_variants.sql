SELECT skill,
       first(skill) OVER (
           PARTITION BY lower(regexp_replace(skill, '[ \t\r\n]', '', 'g'))
           ORDER BY count(*) DESC, sum(taught) DESC, length(skill), skill
       ) AS usual_spelling,
       count(*) AS row_count
FROM (SELECT skill, 1 AS taught FROM skill_proficiency UNION ALL SELECT skill, 0 FROM skill_interest)
GROUP BY skill
QUALIFY skill <> usual_spelling
