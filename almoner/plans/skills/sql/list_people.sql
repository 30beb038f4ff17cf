FROM (SELECT count(if(COLUMNS(* EXCLUDE skill) >= 1, 1, NULL)) FROM skill_proficiency)
UNPIVOT (held_cells FOR label IN (COLUMNS(*)))
