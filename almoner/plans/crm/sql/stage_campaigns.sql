FROM crm_campaign AS staged(
    campaign_id, campaign_name, campaign_type, campaign_status, start_date, end_date,
    actual_cost, description, is_active, created_date
)
