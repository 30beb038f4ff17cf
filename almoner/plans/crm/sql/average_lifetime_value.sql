SELECT count(*) AS donor_groups,
       coalesce(sum(donor_total), 0) AS total_amount,
       avg(donor_total)::DOUBLE AS avg_lifetime_value,
       (avg(donor_total) FILTER (contact_id IS NOT NULL))::DOUBLE AS avg_identified_value
FROM $donor_totals
WHERE donor_total IS NOT NULL
