FROM $stage_campaign_members WHERE has_responded
