FROM crm_opportunity AS staged(
    opportunity_id, contact_id, campaign_id, opportunity_name, amount, close_date,
    stage_name, is_closed, is_won, opportunity_type, created_date
)
