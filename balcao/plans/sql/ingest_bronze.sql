-- Each list holds the non-null values of a feed's columns, in the order of the names.
WITH feeds (table_name, row_count, names, filled) AS (
    SELECT
        'products',
        count(*),
        ['product_id', 'product_name', 'category', 'brand', 'current_price', 'created_at'],
        [UNPACK(count(COLUMNS(*)))]
    FROM raw_products
    UNION ALL
    SELECT
        'customers',
        count(*),
        ['customer_id', 'customer_name', 'state', 'country', 'registered_at'],
        [UNPACK(count(COLUMNS(*)))]
    FROM raw_customers
    UNION ALL
    SELECT
        'sales',
        count(*),
        ['sale_id', 'sold_at', 'customer_id', 'product_id', 'channel', 'quantity', 'unit_price'],
        [UNPACK(count(COLUMNS(*)))]
    FROM raw_sales
    UNION ALL
    SELECT
        'competitor_prices',
        count(*),
        ['product_id', 'competitor', 'competitor_price', 'collected_at'],
        [UNPACK(count(COLUMNS(*)))]
    FROM raw_quotes
)
SELECT
    table_name,
    unnest(names) AS column_name,
    generate_subscripts(names, 1)::INTEGER AS column_position,
    row_count,
    row_count - unnest(filled) AS null_count
FROM feeds
