SELECT customer_id, customer_name, state, segment, purchase_count, revenue, revenue_rank
FROM customer_segments
WHERE revenue_rank <= 10
