WITH plausible AS (
    SELECT
        product_id,
        count(*) FILTER (suspect_price) AS suspect_quotes,
        round(((sum(price) * 1000)::BIGINT // nullif(count(price), 0)) * 0.001, 2)::DECIMAL(10, 2)
            AS mean,
        min(price) AS low,
        max(price) AS high
    FROM (
        SELECT *, if(suspect_price, NULL, competitor_price) AS price FROM silver_competitor_prices
    )
    GROUP BY product_id
)
SELECT
    product_id,
    our_price,
    suspect_quotes,
    market_avg,
    price_position,
    mean AS plausible_avg,
    CASE sign(our_price - mean)
        WHEN 1 THEN if(our_price > high, 'MAIS_CARO_QUE_TODOS', 'ACIMA_DA_MEDIA')
        WHEN -1 THEN if(our_price < low, 'MAIS_BARATO_QUE_TODOS', 'ABAIXO_DA_MEDIA')
        WHEN 0 THEN 'NA_MEDIA'
    END AS plausible_position
FROM price_competitiveness
JOIN plausible USING (product_id)
WHERE has_suspect_price AND plausible_position IS DISTINCT FROM price_position
