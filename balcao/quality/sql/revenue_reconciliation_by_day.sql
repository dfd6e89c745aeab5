WITH g AS (
    SELECT sale_date, channel, sum(sale_count) AS n, sum(revenue) AS amount
    FROM sales_by_time
    GROUP BY ALL
),
s AS (
    SELECT sale_date, channel, count(*) AS n, sum(revenue) AS amount FROM upsert_sales GROUP BY ALL
)
SELECT
    coalesce(g.sale_date, s.sale_date) AS sale_date,
    coalesce(g.channel, s.channel) AS channel,
    coalesce(g.n, 0)::BIGINT AS gold_sales,
    coalesce(s.n, 0) AS silver_sales,
    coalesce(g.amount, 0)::DECIMAL(18, 2) AS gold_revenue,
    coalesce(s.amount, 0)::DECIMAL(18, 2) AS silver_revenue,
    (silver_revenue - gold_revenue)::DECIMAL(18, 2) AS revenue_difference
FROM g
FULL JOIN s
    ON g.sale_date IS NOT DISTINCT FROM s.sale_date AND g.channel IS NOT DISTINCT FROM s.channel
WHERE gold_sales != silver_sales OR gold_revenue != silver_revenue
