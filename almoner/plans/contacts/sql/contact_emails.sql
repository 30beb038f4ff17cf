SELECT DISTINCT id, address
FROM (SELECT id, lower(trim(email, ' ')) AS address FROM crm_contact)
WHERE id IS NOT NULL AND contains(address, '@') AND address <> 'unknown@mail.example'
