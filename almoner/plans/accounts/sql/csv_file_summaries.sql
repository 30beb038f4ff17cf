SELECT file_id,
       first(fields) FILTER (record_no = 0) AS header,
       count(*) FILTER (record_no > 0) AS row_count,
       count(record_no) > count(fields) OR count(DISTINCT len(fields)) > 1 AS malformed
FROM landed_files LEFT JOIN $csv_records USING (file_id)
GROUP BY file_id
