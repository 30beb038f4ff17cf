SELECT year(close_date)::INT AS gift_year, unnest([10, 25, 50, 75, 90, 99]) AS percentile, count(*) AS gift_count
FROM $won_gifts
WHERE amount > 0 AND close_date IS NOT NULL
GROUP BY gift_year
