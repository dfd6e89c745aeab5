SELECT
    sale_date,
    weekday,
    weekday_num,
    sale_hour,
    channel,
    count(*) AS sale_count,
    sum(quantity)::BIGINT AS units_sold,
    sum(revenue)::DECIMAL(18, 2) AS revenue,
    count(DISTINCT customer_id) AS unique_customers
FROM silver_sales
GROUP BY sale_date, weekday, weekday_num, sale_hour, channel
