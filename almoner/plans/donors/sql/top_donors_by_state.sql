SELECT state,
       (row_number() OVER (PARTITION BY state ORDER BY donor_total DESC, contact_id))::INT AS state_rank,
       contact_id,
       donor_total AS lifetime_amount,
       donor_total::DOUBLE / (sum(donor_total) OVER (PARTITION BY state))::DOUBLE AS state_share
FROM (SELECT id, max(nullif(upper(trim(mailingstate, ' ')), '')) AS state FROM crm_contact GROUP BY id)
JOIN $donor_totals ON contact_id = id
WHERE donor_total > 0
QUALIFY state_rank <= 10
