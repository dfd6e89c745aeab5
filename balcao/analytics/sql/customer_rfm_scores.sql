-- A rank, less one, is the number of buyers that are strictly worse.
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // count(*) OVER ())::INTEGER
        AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue NULLS FIRST) - 1) // count(*) OVER ())::INTEGER
        AS revenue_score
FROM (
    SELECT
        customer_id,
        (max(max(sale_date)) OVER () - max(sale_date))::INTEGER AS recency_days,
        count(DISTINCT sale_date) AS purchase_days,
        sum(revenue)::DECIMAL(18, 2) AS revenue
    FROM valid_sales
    GROUP BY customer_id
)
