SELECT
    product_id,
    created_at,
    min(sold_at) AS first_sold_at,
    (created_at::DATE - min(sale_date))::INTEGER AS lead_days,
    count(*) AS sale_count,
    sum(revenue)::DECIMAL(18, 2) AS revenue
FROM silver_sales
JOIN silver_products USING (product_id)
WHERE sold_before_listing
GROUP BY product_id, created_at
