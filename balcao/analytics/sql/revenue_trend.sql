WITH calendar AS (
    SELECT category, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS sale_date
    FROM (
        SELECT DISTINCT
            category, min(sale_date) OVER () AS first_day, max(sale_date) OVER () AS last_day
        FROM categorised_sales
    )
),
days AS (
    SELECT category, sale_date, coalesce(sum(revenue), 0) AS amount
    FROM calendar
    LEFT JOIN categorised_sales USING (category, sale_date)
    GROUP BY ALL
),
summed AS (
    SELECT
        category,
        d.sale_date,
        d.amount,
        sum(e.amount) FILTER (e.sale_date > d.sale_date - 7) AS week_total,
        sum(e.amount) FILTER (e.sale_date >= date_trunc('month', d.sale_date)) AS month_total,
        nullif(sum(e.amount) FILTER (e.sale_date = d.sale_date - 7), 0) AS base
    FROM days AS d
    JOIN days AS e USING (category)
    WHERE e.sale_date <= d.sale_date
    GROUP BY ALL
)
SELECT
    category,
    sale_date,
    amount::DECIMAL(18, 2) AS revenue,
    week_total::DECIMAL(18, 2) AS revenue_7d,
    month_total::DECIMAL(18, 2) AS month_to_date,
    round((((amount - base) * 10000000)::HUGEINT // (base * 100)::HUGEINT)::BIGINT * 0.001, 2)
        ::DECIMAL(18, 2) AS week_change_pct
FROM summed
