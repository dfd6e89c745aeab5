-- With online sales of November and December 2025 selected.
SELECT
    'channel' AS filter_name,
    channel AS filter_value,
    count(*) FILTER (sale_date BETWEEN '2025-11-01' AND '2025-12-31') AS matching_rows
FROM sales_by_time
GROUP BY channel
UNION ALL
SELECT 'date', sale_date::VARCHAR, count(*) FILTER (channel = 'ecommerce')
FROM sales_by_time
GROUP BY sale_date
