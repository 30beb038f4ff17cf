SELECT 'person' AS kind, * FROM $list_people
UNION ALL
SELECT 'skill', * FROM $list_skills
