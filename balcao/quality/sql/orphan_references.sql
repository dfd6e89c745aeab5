SELECT link, missing_id, count(*) AS row_count, sum(revenue)::DECIMAL(18, 2) AS revenue
FROM (
    SELECT 'sale_product' AS link, product_id AS missing_id, revenue
    FROM reloaded_sales ANTI JOIN reloaded_products USING (product_id)
    UNION ALL
    SELECT 'sale_customer', customer_id, revenue
    FROM reloaded_sales ANTI JOIN reloaded_customers USING (customer_id)
    UNION ALL
    SELECT 'quote_product', product_id, NULL
    FROM reloaded_quotes ANTI JOIN reloaded_products USING (product_id)
)
WHERE missing_id IS NOT NULL
GROUP BY link, missing_id
