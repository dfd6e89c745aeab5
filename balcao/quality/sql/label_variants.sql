WITH products AS (FROM raw_products UNION ALL BY NAME FROM product_updates),
labels (feed, column_name, label) AS (
    SELECT 'products', 'category', category FROM products
    UNION ALL SELECT 'products', 'brand', brand FROM products
    UNION ALL SELECT 'customers', 'country', country FROM raw_customers
    UNION ALL SELECT 'customers', 'country', country FROM customer_updates
    UNION ALL SELECT 'sales', 'channel', channel FROM raw_sales
    UNION ALL SELECT 'sales', 'channel', channel FROM sale_updates
    UNION ALL SELECT 'competitor_prices', 'competitor', competitor FROM raw_quotes
    UNION ALL SELECT 'competitor_prices', 'competitor', competitor FROM quote_updates
),
spellings AS (
    SELECT
        *,
        strip_accents(regexp_replace(lower(label), '[\s\pZ]', '', 'g')) AS folded,
        column_name IN ('channel', 'country') AS is_closed,
        CASE
            WHEN column_name = 'channel' AND folded IN ('ecommerce', 'loja_fisica') THEN folded
            WHEN column_name = 'country' AND folded IN ('br', 'bra', 'brasil', 'brazil')
                THEN 'Brasil'
        END AS known
    FROM (SELECT *, count(*) AS row_count FROM labels WHERE label IS NOT NULL GROUP BY ALL)
),
judged AS (
    SELECT *, if(is_closed, known, first_value(label) OVER alike) AS usual_label
    FROM spellings
    WINDOW alike AS (PARTITION BY feed, column_name, folded ORDER BY row_count DESC, label)
)
SELECT
    judged.feed,
    judged.column_name,
    judged.label,
    judged.row_count,
    usual_label,
    coalesce(usual.row_count, 0) AS usual_row_count
FROM judged
LEFT JOIN spellings AS usual ON usual.column_name = judged.column_name AND usual.label = usual_label
WHERE judged.label IS DISTINCT FROM usual_label
