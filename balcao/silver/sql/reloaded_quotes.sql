-- Silver quotes, rebuilt from the export together with all updates.
SELECT
    product_id,
    competitor,
    competitor_price,
    collected_at,
    competitor_price * 10 < current_price * 6 AS suspect_price
FROM quote_versions
LEFT JOIN reloaded_products USING (product_id)
WHERE preference = 1
