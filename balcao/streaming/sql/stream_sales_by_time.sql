SELECT
    date_trunc('hour', sold_at) AS hour_start,
    channel,
    count(*) AS sale_count,
    sum(quantity)::BIGINT AS units_sold,
    sum(revenue)::DECIMAL(18, 2) AS revenue,
    count(DISTINCT customer_id) AS unique_customers
FROM valid_sales
GROUP BY hour_start, channel
