SELECT skill, count(*) AS value FROM $person_skill_profiles GROUP BY skill
