FROM crm_opportunity WHERE iswon AND contactid IS NOT NULL AND closedate <= DATE '2024-12-31'
