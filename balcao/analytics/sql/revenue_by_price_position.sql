SELECT
    category,
    price_position,
    count(*) AS product_count,
    sum(p.units_sold)::BIGINT AS units_sold,
    sum(p.revenue)::DECIMAL(18, 2) AS revenue,
    sum(p.units_sold * our_price)::DECIMAL(18, 2) AS revenue_at_our_price,
    sum(p.units_sold * market_avg)::DECIMAL(18, 2) AS revenue_at_market
FROM price_competitiveness AS p
WHERE our_price IS NOT NULL AND market_avg IS NOT NULL
GROUP BY category, price_position
