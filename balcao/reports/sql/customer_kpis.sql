SELECT
    count(*) AS customer_count,
    count(*) FILTER (segment = 'VIP') AS vip_count,
    round(
        ((sum(revenue) * 1000)::HUGEINT // nullif(sum(purchase_count), 0))::BIGINT * 0.001, 2
    )::DECIMAL(18, 2) AS avg_ticket,
    max(customer_id) FILTER (revenue_rank = 1) AS top_customer_id,
    max(customer_name) FILTER (revenue_rank = 1) AS top_customer_name,
    max(revenue) FILTER (revenue_rank = 1) AS top_customer_revenue
FROM customer_segments
