-- Every raw sales row, cleaned by itself and flagged against the export's products.
SELECT
    sale_id,
    sold_at,
    sold_at::DATE AS sale_date,
    hour(sold_at)::INTEGER AS sale_hour,
    (dayofweek(sold_at) + 1)::INTEGER AS weekday_num,
    ['Domingo', 'Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado'][weekday_num] AS weekday,
    customer_id,
    product_id,
    channel,
    quantity,
    price AS unit_price,
    try_cast(quantity::DECIMAL(28, 0) * price AS DECIMAL(18, 2)) AS revenue,
    created_at IS NOT NULL AS product_registered,
    created_at IS NOT NULL AND sold_at < created_at AS sold_before_listing,
    arrived_at,
    coalesce(
        sale_id IS NOT NULL AND sold_at IS NOT NULL
            AND customer_id IS NOT NULL AND product_id IS NOT NULL
            AND quantity > 0 AND price > 0 AND channel IN ('ecommerce', 'loja_fisica'),
        false
    ) AS is_valid,
    row_number() OVER (
        PARTITION BY sale_id
        ORDER BY sold_at DESC, customer_id DESC, product_id DESC, channel DESC, quantity DESC,
            price DESC
    ) AS preference
FROM (
    SELECT *, try_cast(unit_price::VARCHAR AS DECIMAL(10, 2)) AS price
    FROM (FROM raw_sales UNION ALL BY NAME FROM sale_updates)
)
LEFT JOIN silver_products USING (product_id)
