FROM crm_opportunity WHERE id IS NULL
