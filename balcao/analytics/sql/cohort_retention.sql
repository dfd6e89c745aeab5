WITH joined AS (
    SELECT customer_id, date_trunc('month', min(sale_date))::DATE AS cohort_month
    FROM valid_sales
    GROUP BY customer_id
),
cohorts AS (SELECT cohort_month, count(*) AS cohort_size FROM joined GROUP BY cohort_month)
SELECT
    cohort_month,
    date_diff('month', cohort_month, sale_date)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    sum(revenue)::DECIMAL(18, 2) AS revenue,
    active_customers / cohort_size AS retention
FROM valid_sales
JOIN joined USING (customer_id)
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
