SELECT
    product_id,
    count(*) AS competitor_count,
    our_price,
    market_avg,
    market_min,
    market_max,
    price_position,
    has_suspect_price
FROM price_competitiveness
JOIN silver_competitor_prices USING (product_id)
GROUP BY ALL
