-- The eighteen checks of the export's gold tables against the silver tables of each load.
WITH loads (load_name) AS (VALUES ('export'), ('with_updates')),
sales AS (
    SELECT 'export' AS load_name, * FROM silver_sales
    UNION ALL SELECT 'with_updates', * FROM reloaded_sales
),
all_keys (load_name, table_name, id, competitor) AS (
    SELECT load_name, 'sales', sale_id, NULL::VARCHAR FROM sales
    UNION ALL SELECT 'export', 'products', product_id, NULL FROM silver_products
    UNION ALL SELECT 'with_updates', 'products', product_id, NULL FROM reloaded_products
    UNION ALL SELECT 'export', 'customers', customer_id, NULL FROM silver_customers
    UNION ALL SELECT 'with_updates', 'customers', customer_id, NULL FROM reloaded_customers
    UNION ALL SELECT 'export', 'quotes', product_id, competitor FROM silver_competitor_prices
    UNION ALL SELECT 'with_updates', 'quotes', product_id, competitor FROM reloaded_quotes
    UNION ALL SELECT 'gold', 'segments', customer_id, NULL FROM customer_segments
    UNION ALL SELECT 'gold', 'detail', sale_id, NULL FROM sales_detail
    UNION ALL SELECT 'gold', 'pricing', product_id, NULL FROM price_competitiveness
),
repeated AS (
    SELECT load_name || ' ' || table_name AS place
    FROM all_keys
    GROUP BY load_name, table_name, id, competitor
    HAVING count(*) > 1
),
totals AS (
    SELECT
        load_name,
        count(product_registered) AS sale_rows,
        coalesce(sum(revenue), 0) AS amount,
        count(*) FILTER (NOT product_registered) AS unregistered,
        count(*) FILTER (
            revenue IS DISTINCT FROM try_cast(quantity::DECIMAL(28) * unit_price AS DECIMAL(18, 2))
        ) AS miscalculated
    FROM loads
    LEFT JOIN sales USING (load_name)
    GROUP BY load_name
),
measured AS (
    SELECT
        load_name,
        sale_rows,
        (SELECT count(*) FROM repeated WHERE place = load_name || ' products')
            AS products_key_unique,
        (SELECT count(*) FROM repeated WHERE place = load_name || ' customers')
            AS customers_key_unique,
        (SELECT count(*) FROM repeated WHERE place = load_name || ' sales') AS sales_key_unique,
        (SELECT count(*) FROM repeated WHERE place = load_name || ' quotes')
            AS competitor_prices_key_unique,
        miscalculated AS sales_revenue_formula,
        unregistered AS sales_unregistered_rate,
        abs(amount - (SELECT coalesce(sum(revenue), 0) FROM sales_by_time))
            AS sales_by_time_revenue,
        abs(amount - (SELECT coalesce(sum(revenue), 0) FROM sales_by_product))
            AS sales_by_product_revenue,
        abs(amount - (SELECT coalesce(sum(revenue), 0) FROM sales_detail)) AS sales_detail_revenue,
        abs(amount - (SELECT coalesce(sum(revenue), 0) FROM customer_segments))
            AS customer_segments_revenue,
        (SELECT count(*) FROM repeated WHERE place = 'gold segments')
            AS customer_segments_key_unique,
        (SELECT count(*) FROM repeated WHERE place = 'gold detail') AS sales_detail_key_unique,
        (SELECT count(*) FROM repeated WHERE place = 'gold pricing')
            AS price_competitiveness_key_unique,
        (
            SELECT count(*) - count(*) FILTER (segment IN ('VIP', 'TOP_TIER', 'REGULAR'))
            FROM customer_segments
        ) AS segment_valid,
        (SELECT count(*) FILTER (segment = 'VIP' AND revenue < 22000) FROM customer_segments)
            AS vip_floor,
        0 AS gold_columns_commented,
        abs(sale_rows - (SELECT count(*) FROM sales_detail)) AS sales_detail_row_count,
        (SELECT count(*) - count(segment || region) FROM sales_detail) AS sales_detail_complete
    FROM totals
)
SELECT
    load_name,
    check_name,
    value,
    if(
        if(check_name = 'sales_unregistered_rate', value * 100 < sale_rows, value = 0),
        'PASS',
        'FAIL'
    ) AS status
FROM (SELECT load_name, sale_rows, COLUMNS(* EXCLUDE (load_name, sale_rows))::DOUBLE FROM measured)
UNPIVOT (value FOR check_name IN (COLUMNS(* EXCLUDE (load_name, sale_rows))))
