WITH known AS (
    SELECT sale_id, arg_max(competitor_price, collected_at) AS price
    FROM valid_sales
    JOIN quote_history USING (product_id)
    WHERE collected_at <= sold_at
    GROUP BY sale_id, competitor
)
SELECT
    sale_id,
    product_id,
    sold_at,
    unit_price,
    count(price) AS competitor_count,
    min(price) AS market_min,
    round(((sum(price) * 1000)::BIGINT // nullif(count(price), 0)) * 0.001, 2)::DECIMAL(10, 2)
        AS market_avg,
    max(price) AS market_max,
    CASE sign(unit_price - market_avg)
        WHEN 1 THEN if(unit_price > market_max, 'MAIS_CARO_QUE_TODOS', 'ACIMA_DA_MEDIA')
        WHEN -1 THEN if(unit_price < market_min, 'MAIS_BARATO_QUE_TODOS', 'ABAIXO_DA_MEDIA')
        WHEN 0 THEN 'NA_MEDIA'
    END AS price_position
FROM valid_sales
LEFT JOIN known USING (sale_id)
GROUP BY sale_id, product_id, sold_at, unit_price
