SELECT
    * REPLACE (revenue::DECIMAL(18, 2) AS revenue, list_revenue::DECIMAL(18, 2) AS list_revenue),
    round(
        (((list_revenue - revenue) * 10000000)::HUGEINT // (list_revenue * 100)::HUGEINT)::BIGINT
            * 0.001,
        2
    )::DECIMAL(18, 2) AS discount_pct
FROM (
    SELECT
        category,
        price_band,
        channel,
        count(*) AS sale_count,
        count(*) FILTER (unit_price < current_price) AS discounted_sales,
        sum(revenue) AS revenue,
        sum(quantity * current_price) AS list_revenue
    FROM valid_sales
    JOIN silver_products USING (product_id)
    WHERE current_price > 0
    GROUP BY category, price_band, channel
)
