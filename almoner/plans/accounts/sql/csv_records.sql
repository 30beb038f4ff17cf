-- Every record of every landed file; the header is record 0, and an open quote gives null fields.
-- The text is cut into fields, each with the comma or line end that follows it.
WITH texts AS (
    SELECT file_id, if(starts_with(content, chr(65279)), content[2:], content) || E'\r\n' AS text FROM landed_files
),
tokens AS (
    SELECT file_id, unnest(list) AS token, generate_subscripts(list, 1) AS token_no
    FROM (
        SELECT file_id,
               regexp_extract_all(text, '(?s)"(?:[^"]|"")*"(?:,|\r?\n)|".*|[^,\n]*[,\n]') AS list
        FROM texts
    )
),
fields AS (
    SELECT file_id, token_no,
           count(*) FILTER (ends_with(token, E'\n')) OVER (
               PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS line_no,
           regexp_replace(token, '(,|\r?\n)\z', '') AS raw,
           starts_with(token, '"') AND NOT regexp_full_match(raw, '(?s)"(?:[^"]|"")*"') AS is_open,
           if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw) AS field
    FROM tokens
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no,
       if(bool_or(is_open), NULL, list(field ORDER BY token_no)) AS fields
FROM fields
GROUP BY file_id, line_no
HAVING count(*) > 1 OR max(raw) <> ''
