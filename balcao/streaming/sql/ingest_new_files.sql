SELECT
    arrived_at,
    count(*) AS row_count,
    count(DISTINCT sale_id) AS sale_ids,
    min(sold_at) AS first_sold_at,
    max(sold_at) AS last_sold_at
FROM (FROM raw_sales UNION ALL BY NAME FROM sale_updates)
GROUP BY arrived_at
