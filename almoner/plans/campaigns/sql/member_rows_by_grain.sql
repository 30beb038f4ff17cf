SELECT * EXCLUDE contacts FROM $exact_reach
