WITH cleaned (side, table_name, key_id, competitor, content) AS (
    SELECT 'old', 'products', product_id, NULL, to_json(t) FROM silver_products t
    UNION ALL SELECT 'new', 'products', product_id, NULL, to_json(t) FROM reloaded_products t
    UNION ALL SELECT 'old', 'customers', customer_id, NULL, to_json(t) FROM silver_customers t
    UNION ALL SELECT 'new', 'customers', customer_id, NULL, to_json(t) FROM reloaded_customers t
    UNION ALL SELECT 'old', 'sales', sale_id, NULL, to_json(t) FROM silver_sales t
    UNION ALL SELECT 'new', 'sales', sale_id, NULL, to_json(t) FROM reloaded_sales t
    UNION ALL
    SELECT 'old', 'competitor_prices', product_id, competitor, to_json(t)
    FROM silver_competitor_prices t
    UNION ALL
    SELECT 'new', 'competitor_prices', product_id, competitor, to_json(t) FROM reloaded_quotes t
),
paired AS (
    SELECT
        table_name,
        key_id,
        competitor,
        any_value(content) FILTER (side = 'old') AS earlier,
        any_value(content) FILTER (side = 'new') AS later
    FROM cleaned
    GROUP BY ALL
)
SELECT
    table_name,
    key_id,
    competitor,
    CASE WHEN earlier IS NULL THEN 'INSERTED' WHEN later IS NULL THEN 'DELETED' ELSE 'UPDATED' END
        AS change_type,
    CASE WHEN change_type = 'UPDATED' THEN array_to_string(list_sort(list_filter(
        json_keys(later), lambda name: (earlier ->> name) IS DISTINCT FROM (later ->> name)
    )), ',') END AS changed_columns,
    CASE WHEN table_name = 'sales' THEN
        coalesce((later ->> 'revenue')::DECIMAL(18, 2), 0)
            - coalesce((earlier ->> 'revenue')::DECIMAL(18, 2), 0)
    END::DECIMAL(18, 2) AS revenue_change
FROM paired
WHERE earlier IS DISTINCT FROM later
