SELECT segment, count(*) AS customer_count FROM customer_segments GROUP BY segment
