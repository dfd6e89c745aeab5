SELECT
    competitor,
    count(*) AS product_count,
    count(*) FILTER (competitor_price < current_price) AS undercut_count,
    count(*) FILTER (place = 1) AS cheapest_count,
    count(*) FILTER (suspect_price) AS suspect_count,
    median(competitor_price::DOUBLE / current_price::DOUBLE) AS median_ratio
FROM (
    SELECT *, rank() OVER (PARTITION BY product_id ORDER BY competitor_price) AS place
    FROM silver_competitor_prices
    JOIN silver_products USING (product_id)
    WHERE competitor_price > 0 AND current_price > 0
)
GROUP BY competitor
