SELECT *
FROM (
    SELECT
        sale_id,
        product_id,
        sale_date,
        s.product_registered AS was_registered,
        created_at IS NOT NULL AS product_registered,
        s.sold_before_listing AS was_before_listing,
        created_at IS NOT NULL AND sold_at < created_at AS sold_before_listing
    FROM silver_sales AS s
    LEFT JOIN upsert_products USING (product_id)
)
WHERE was_registered != product_registered
    OR was_before_listing IS DISTINCT FROM sold_before_listing
