WITH cleaned AS (
    SELECT *, lower(trim(email, ' ')) AS address, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM $stage_contacts JOIN $contact_identity_clusters USING (contact_id)
),
merged AS (
    SELECT master_id, cluster_size, cluster_amount,
           first({'first_name': first_name, 'last_name': last_name}
                 ORDER BY created_date DESC, contact_id DESC, first_name DESC, last_name DESC)
               FILTER (trim(last_name, ' ') <> '') AS name,
           first(address ORDER BY created_date DESC, contact_id DESC, address DESC)
               FILTER (contains(address, '@') AND address <> 'unknown@mail.example') AS email,
           first(digits ORDER BY created_date DESC, contact_id DESC, digits DESC)
               FILTER (length(digits) >= 7 AND trim(digits, '0') <> '') AS phone,
           first(struct_pack(mailing_city, mailing_state, mailing_postal_code, mailing_country)
                 ORDER BY created_date DESC, contact_id DESC,
                          mailing_city DESC, mailing_state DESC, mailing_postal_code DESC, mailing_country DESC)
               FILTER (trim(mailing_postal_code, ' ') <> '') AS home
    FROM cleaned
    GROUP BY ALL
)
SELECT master_id, name.*, email, phone, home.*, cluster_size, cluster_amount FROM merged
