-- Every raw product row, cleaned by itself. Rows of the export have no arrival.
SELECT
    product_id,
    trim(raw.product_name, ' ') AS product_name,
    category,
    brand,
    price AS current_price,
    created_at,
    CASE WHEN price > 1000 THEN 'PREMIUM' WHEN price > 500 THEN 'MEDIO' ELSE 'BASICO' END
        AS price_band,
    arrived_at,
    coalesce(product_id IS NOT NULL AND price > 0, false) AS is_valid,
    row_number() OVER (
        PARTITION BY product_id
        ORDER BY created_at DESC, raw.product_name DESC, category DESC, brand DESC, price DESC
    ) AS preference
FROM (
    SELECT *, try_cast(current_price::VARCHAR AS DECIMAL(10, 2)) AS price
    FROM (FROM raw_products UNION ALL BY NAME FROM product_updates)
) AS raw
