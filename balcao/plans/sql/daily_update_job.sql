-- Gold is derived from silver, so only these faults of the data itself can fail the audit.
WITH sales AS (
    SELECT product_id, revenue, created_at IS NULL AS unregistered, region
    FROM upsert_sales
    LEFT JOIN upsert_products USING (product_id)
    LEFT JOIN upsert_customers USING (customer_id)
),
verdict AS (
    SELECT count(*) FILTER (unregistered) * 100 < count(*) AND count(region) = count(*) AS passed
    FROM sales
),
compared AS (FROM upsert_products SEMI JOIN upsert_competitor_prices USING (product_id)),
sizes (stage, name, row_count, revenue) AS (
    SELECT 'silver', 'sales', count(*), sum(revenue) FROM sales
    UNION ALL SELECT 'silver', 'products', count(*), NULL FROM upsert_products
    UNION ALL SELECT 'silver', 'customers', count(*), NULL FROM upsert_customers
    UNION ALL SELECT 'silver', 'competitor_prices', count(*), NULL FROM upsert_competitor_prices
    UNION ALL SELECT 'silver', 'product_price_history', count(*), NULL FROM product_price_history
    UNION ALL
    SELECT 'quarantine', 'products', count(arrived_at), NULL
    FROM product_versions WHERE NOT is_valid
    UNION ALL
    SELECT 'quarantine', 'customers', count(arrived_at), NULL
    FROM customer_versions WHERE NOT is_valid
    UNION ALL
    SELECT 'quarantine', 'sales', count(arrived_at), NULL
    FROM sale_versions WHERE NOT is_valid
    UNION ALL
    SELECT 'quarantine', 'competitor_prices', count(arrived_at), NULL
    FROM quote_versions WHERE NOT is_valid
    UNION ALL SELECT 'gold', 'sales_by_time', count(*), sum(revenue) FROM incremental_sales_by_time
    UNION ALL
    SELECT 'gold', 'sales_by_product', count(DISTINCT [product_id]), sum(revenue) FROM sales
    UNION ALL SELECT 'gold', 'sales_detail', count(*), sum(revenue) FROM sales
    UNION ALL
    SELECT 'gold', 'customer_segments', count(*), sum(revenue) FROM incremental_customer_segments
    UNION ALL
    SELECT 'gold', 'price_competitiveness', count(DISTINCT product_id), sum(coalesce(revenue, 0))
    FROM compared LEFT JOIN sales USING (product_id)
)
SELECT stage, name, 'DONE' AS status, row_count, revenue::DECIMAL(18, 2) AS revenue FROM sizes
UNION ALL SELECT 'audit', 'full_audit', if(passed, 'DONE', 'FAILED'), NULL, NULL FROM verdict
UNION ALL
SELECT
    'report',
    unnest(['commercial', 'pricing', 'customer_success']),
    if(passed, 'DONE', 'SKIPPED'),
    NULL,
    NULL
FROM verdict
