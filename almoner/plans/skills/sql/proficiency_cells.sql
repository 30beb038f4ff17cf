FROM skill_proficiency UNPIVOT INCLUDE NULLS (proficiency FOR person IN (COLUMNS(* EXCLUDE skill)))
