WITH prospects AS (
    SELECT account_code, lower(trim(fields[list_position(header, 'email')], ' ')) AS email, count(*) AS record_count
    FROM $account_claims JOIN $well_formed_records USING (file_id)
    WHERE contains(email, '@') AND email <> 'unknown@mail.example'
    GROUP BY ALL
)
SELECT account_code, email, record_count, count(id) AS contact_count, min(id) AS contact_id,
       coalesce(sum(donor_total), 0) AS lifetime_amount
FROM prospects
LEFT JOIN $contact_emails ON address = email
LEFT JOIN $donor_totals totals ON totals.contact_id = id
GROUP BY account_code, email, record_count
