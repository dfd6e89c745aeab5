SELECT
    product_id,
    product_name,
    category,
    current_price,
    max(sale_date) AS last_sale_date,
    ((SELECT max(sale_date) FROM valid_sales) - coalesce(max(sale_date), created_at::DATE))::INTEGER
        AS idle_days,
    coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue
FROM silver_products
LEFT JOIN valid_sales USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id, product_name, category, current_price, created_at
HAVING idle_days >= 90 OR idle_days IS NULL
