FROM crm_contact AS staged(
    contact_id, first_name, last_name, email, phone,
    mailing_city, mailing_state, mailing_postal_code, mailing_country, created_date
)
