SELECT contact_id, lifetime_giving_amount, lifetime_gift_count, last_gift_date, label AS giving_tier
FROM $giving_metrics JOIN $giving_tier_ranges ON lifetime_giving_amount BETWEEN low AND high
