-- Each product of each checkout, once.
SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, sold_at, channel) AS checkout, product_id
FROM valid_sales
