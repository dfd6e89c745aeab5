SELECT
    customer_id,
    customer_name,
    state_name,
    region,
    segment,
    purchase_count,
    revenue,
    avg_ticket,
    last_purchase
FROM customer_segments
