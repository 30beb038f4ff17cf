FROM crm_campaign_member AS staged(
    campaign_member_id, campaign_id, contact_id, member_status, has_responded, first_responded_date, created_date
)
