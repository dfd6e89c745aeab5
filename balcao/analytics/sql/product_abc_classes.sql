SELECT
    product_id,
    revenue,
    (row_number() OVER best_first)::INTEGER AS revenue_rank,
    (sum(revenue) OVER best_first)::DECIMAL(18, 2) AS running_revenue,
    CASE
        WHEN running_revenue - coalesce(revenue, 0) < 0.80 * sum(revenue) OVER () THEN 'A'
        WHEN running_revenue - coalesce(revenue, 0) < 0.95 * sum(revenue) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (SELECT product_id, sum(revenue)::DECIMAL(18, 2) AS revenue FROM valid_sales GROUP BY ALL)
WINDOW best_first AS (ORDER BY revenue DESC, product_id)
