-- Every sale counts in its own month and, as the earlier figure, in the next.
WITH products AS (
    SELECT
        category,
        product_id,
        (date_trunc('month', sale_date) + to_months(shift))::DATE AS sale_month,
        sum(quantity) FILTER (shift = 0) AS units,
        sum(quantity) FILTER (shift = 1) AS earlier_units,
        coalesce(sum(revenue) FILTER (shift = 0), 0) AS amount,
        sum(revenue) FILTER (shift = 1) AS earlier_amount,
        round(
            ((earlier_amount * 1000)::HUGEINT * (units - earlier_units) // earlier_units)
                ::DECIMAL(30, 0) * 0.001,
            2
        ) AS volume
    FROM (SELECT *, unnest([0, 1]) AS shift FROM categorised_sales WHERE revenue IS NOT NULL)
    GROUP BY category, product_id, sale_month
)
SELECT
    category,
    sale_month,
    coalesce(sum(earlier_amount), 0)::DECIMAL(18, 2) AS previous_revenue,
    coalesce(sum(volume), 0)::DECIMAL(18, 2) AS volume_effect,
    coalesce(sum(amount - earlier_amount - volume), 0)::DECIMAL(18, 2) AS price_effect,
    sum(if(earlier_units IS NULL, amount, 0))::DECIMAL(18, 2) AS entered_revenue,
    sum(if(units IS NULL, -earlier_amount, 0))::DECIMAL(18, 2) AS left_revenue,
    sum(amount)::DECIMAL(18, 2) AS revenue
FROM products
WHERE sale_month > (SELECT min(sale_month) FROM products)
    AND sale_month < (SELECT max(sale_month) FROM products)
GROUP BY category, sale_month
