WITH RECURSIVE handles AS (
    SELECT id, address AS handle FROM $contact_emails
    UNION
    SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM crm_contact
    WHERE id IS NOT NULL AND length(digits) >= 7 AND trim(digits, '0') <> ''
),
links AS (SELECT DISTINCT a.id AS one, b.id AS other FROM handles a JOIN handles b USING (handle)),
reachable(contact_id, other) AS (
    SELECT DISTINCT id, id FROM crm_contact WHERE id IS NOT NULL
    UNION
    SELECT contact_id, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT reachable.contact_id, min(other) AS master_id, count(*) AS cluster_size,
       coalesce(sum(donor_total), 0) AS cluster_amount
FROM reachable LEFT JOIN $donor_totals totals ON totals.contact_id = other
GROUP BY reachable.contact_id
