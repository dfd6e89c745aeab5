SELECT feed, key_id, competitor, count(*) AS row_count, count(DISTINCT content) AS version_count
FROM (
    SELECT 'competitor_prices' AS feed, product_id AS key_id, competitor, r::VARCHAR AS content
    FROM raw_quotes AS r
    UNION ALL SELECT 'products', product_id, NULL, r::VARCHAR FROM raw_products AS r
    UNION ALL SELECT 'customers', customer_id, NULL, r::VARCHAR FROM raw_customers AS r
    UNION ALL SELECT 'sales', sale_id, NULL, r::VARCHAR FROM raw_sales AS r
)
GROUP BY feed, key_id, competitor
HAVING row_count > 1
