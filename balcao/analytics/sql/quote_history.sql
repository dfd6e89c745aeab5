-- The highest valid price per product, competitor and readable time in the export.
SELECT product_id, competitor, collected_at, max(competitor_price) AS competitor_price
FROM quote_versions
WHERE arrived_at IS NULL AND is_valid AND collected_at IS NOT NULL
GROUP BY product_id, competitor, collected_at
