WITH seen AS (
    SELECT product_id, current_price, price_band, NULL::TIMESTAMP AS arrived_at
    FROM silver_products
    WHERE product_id IS NOT NULL AND current_price > 0
    UNION ALL
    SELECT product_id, current_price, price_band, arrived_at
    FROM product_versions
    WHERE arrived_at IS NOT NULL AND is_valid
    QUALIFY preference = min(preference) OVER (PARTITION BY product_id, arrived_at)
),
changed AS (
    SELECT *
    FROM seen
    QUALIFY current_price IS DISTINCT FROM
        lag(current_price) OVER (PARTITION BY product_id ORDER BY arrived_at NULLS FIRST)
)
SELECT
    product_id,
    (row_number() OVER history)::INTEGER AS version_number,
    current_price AS price,
    price_band,
    arrived_at AS valid_from,
    lead(arrived_at) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM changed
WINDOW history AS (PARTITION BY product_id ORDER BY arrived_at NULLS FIRST)
