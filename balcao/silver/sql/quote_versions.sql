-- Every raw quote, cleaned by itself and flagged against the export's products.
SELECT
    product_id,
    competitor,
    price AS competitor_price,
    moment AS collected_at,
    price * 10 < current_price * 6 AS suspect_price,
    arrived_at,
    coalesce(product_id IS NOT NULL AND price > 0, false) AS is_valid,
    row_number() OVER (PARTITION BY product_id, competitor ORDER BY moment DESC, price DESC)
        AS preference
FROM (
    SELECT
        *,
        try_cast(competitor_price::VARCHAR AS DECIMAL(10, 2)) AS price,
        try_cast(
            regexp_extract(
                collected_at, '^ *(\d{4}-\d\d-\d\d([ T][\d:.]+)?)(Z|[+-]\d\d:\d\d)? *$', 1
            ) AS TIMESTAMP
        ) AS moment
    FROM (FROM raw_quotes UNION ALL BY NAME FROM quote_updates)
)
LEFT JOIN silver_products USING (product_id)
