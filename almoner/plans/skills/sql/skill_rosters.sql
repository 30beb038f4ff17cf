SELECT skill, level, level_label, list(person ORDER BY person) AS people, count(*) AS roster_size
FROM $skill_roster
GROUP BY ALL
