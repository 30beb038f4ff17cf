SELECT skill AS label, len([cell FOR cell IN cells IF cell >= 1]) AS held_cells
FROM (SELECT skill, list_value(*COLUMNS(* EXCLUDE skill)) AS cells FROM skill_proficiency)
