FROM skill_interest UNPIVOT INCLUDE NULLS (flag FOR person IN (COLUMNS(* EXCLUDE skill)))
