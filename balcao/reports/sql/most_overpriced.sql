SELECT
    product_id,
    product_name,
    category,
    our_price,
    market_avg,
    market_max,
    gap_to_avg_pct,
    has_suspect_price,
    row_number() OVER (ORDER BY gap_to_avg_pct DESC, product_id)::INTEGER AS gap_rank
FROM price_competitiveness
WHERE our_price > market_max
QUALIFY gap_rank <= 20
