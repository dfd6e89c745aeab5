SELECT
    category,
    sale_count,
    if(is_sound, slope, NULL) AS elasticity,
    if(is_sound, mean_y - slope * mean_x, NULL) AS intercept
FROM (
    SELECT
        category,
        count(*) AS sale_count,
        sale_count >= 30 AND max(x) - min(x) >= 0.001 AS is_sound,
        covar_pop(y, x) / nullif(var_pop(x), 0) AS slope,
        avg(x) AS mean_x,
        avg(y) AS mean_y
    FROM (
        SELECT category, ln(unit_price::DOUBLE / current_price::DOUBLE) AS x, ln(quantity) AS y
        FROM valid_sales
        JOIN silver_products USING (product_id)
        WHERE current_price > 0
    )
    GROUP BY category
)
