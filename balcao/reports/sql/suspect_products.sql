SELECT
    product_id,
    product_name,
    category,
    our_price,
    market_min,
    market_avg,
    gap_to_min_pct,
    price_position
FROM price_competitiveness
WHERE has_suspect_price
