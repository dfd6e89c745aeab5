SELECT
    grouping(region, segment, category, channel)::INTEGER AS rolled_up,
    region,
    segment,
    category,
    channel,
    count(*) AS sale_count,
    sum(quantity)::BIGINT AS units_sold,
    sum(revenue)::DECIMAL(18, 2) AS revenue,
    count(DISTINCT customer_id) AS unique_customers
FROM categorised_sales
LEFT JOIN (SELECT customer_id, region, segment FROM customer_segments) USING (customer_id)
GROUP BY CUBE (region, segment, category, channel)
HAVING sale_count > 0
