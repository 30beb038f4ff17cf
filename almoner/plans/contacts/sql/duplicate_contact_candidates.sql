WITH entries AS (
    SELECT DISTINCT id, nullif(trim(mailingpostalcode, ' '), '') AS postal_code,
           lower(nullif(trim(firstname, ' '), '') || ' ' || nullif(trim(lastname, ' '), '')) AS name
    FROM crm_contact
)
-- The built-in levenshtein counts bytes, so the three kinds of edit are tried at every code point.
SELECT a.id AS contact_a, b.id AS contact_b, min((a.name <> b.name)::INT) AS name_distance
FROM entries a JOIN entries b ON a.postal_code = b.postal_code AND a.id < b.id
WHERE abs(length(a.name) - length(b.name)) <= 1
  AND list_bool_or([
      left(a.name, i) = left(b.name, i) AND (
          substr(a.name, i + 2) IN (substr(b.name, i + 1), substr(b.name, i + 2))
          OR substr(a.name, i + 1) = substr(b.name, i + 2)
      )
      FOR i IN generate_series(0, length(a.name))
  ])
GROUP BY a.id, b.id
