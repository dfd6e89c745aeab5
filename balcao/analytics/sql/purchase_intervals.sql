SELECT
    customer_id,
    count(*) AS purchase_days,
    median(gap) AS median_gap_days,
    max(gap)::INTEGER AS longest_gap_days,
    min(age)::INTEGER AS silent_days,
    silent_days > longest_gap_days AS overdue
FROM (
    SELECT
        customer_id,
        sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap,
        max(sale_date) OVER () - sale_date AS age
    FROM (SELECT DISTINCT customer_id, sale_date FROM valid_sales)
)
GROUP BY customer_id
HAVING purchase_days >= 2
