FROM $stage_opportunities WHERE is_won
