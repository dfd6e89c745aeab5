WITH market AS (
    SELECT
        product_id,
        round(
            ((sum(competitor_price) * 1000)::BIGINT // nullif(count(competitor_price), 0)) * 0.001,
            2
        )::DECIMAL(10, 2) AS mean,
        min(competitor_price) AS low,
        max(competitor_price) AS high
    FROM upsert_competitor_prices
    GROUP BY product_id
)
SELECT
    product_id,
    our_price AS old_price,
    current_price AS new_price,
    market_avg AS old_market_avg,
    mean AS new_market_avg,
    price_position AS old_position,
    CASE sign(current_price - mean)
        WHEN 1 THEN if(current_price > high, 'MAIS_CARO_QUE_TODOS', 'ACIMA_DA_MEDIA')
        WHEN -1 THEN if(current_price < low, 'MAIS_BARATO_QUE_TODOS', 'ABAIXO_DA_MEDIA')
        ELSE 'NA_MEDIA'
    END AS new_position
FROM upsert_products
JOIN market USING (product_id)
LEFT JOIN price_competitiveness USING (product_id)
WHERE new_position IS DISTINCT FROM old_position
