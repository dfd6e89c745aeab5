-- The rows and revenue of every bronze, silver and gold table of the export.
SELECT stage, name, row_count, revenue::DECIMAL(18, 2) AS revenue
FROM (
    SELECT 'bronze', 'products', count(*), NULL::DECIMAL(38, 2) FROM raw_products
    UNION ALL SELECT 'bronze', 'customers', count(*), NULL FROM raw_customers
    UNION ALL SELECT 'bronze', 'sales', count(*), NULL FROM raw_sales
    UNION ALL SELECT 'bronze', 'competitor_prices', count(*), NULL FROM raw_quotes
    UNION ALL SELECT 'silver', 'products', count(*), NULL FROM silver_products
    UNION ALL SELECT 'silver', 'customers', count(*), NULL FROM silver_customers
    UNION ALL SELECT 'silver', 'sales', count(*), sum(revenue) FROM silver_sales
    UNION ALL SELECT 'silver', 'competitor_prices', count(*), NULL FROM silver_competitor_prices
    UNION ALL SELECT 'gold', 'sales_by_time', count(*), sum(revenue) FROM sales_by_time
    UNION ALL SELECT 'gold', 'sales_by_product', count(*), sum(revenue) FROM sales_by_product
    UNION ALL SELECT 'gold', 'customer_segments', count(*), sum(revenue) FROM customer_segments
    UNION ALL SELECT 'gold', 'sales_detail', count(*), sum(revenue) FROM sales_detail
    UNION ALL
    SELECT 'gold', 'price_competitiveness', count(*), sum(revenue) FROM price_competitiveness
) AS sizes (stage, name, row_count, revenue)
