SELECT DISTINCT
    sale_id, sold_at, product_id, unit_price, competitor, collected_at, competitor_price
FROM (FROM sale_versions WHERE arrived_at IS NULL AND is_valid)
JOIN (FROM quote_versions WHERE arrived_at IS NULL AND is_valid) USING (product_id)
WHERE competitor_price < unit_price
    AND collected_at <= sold_at
    AND collected_at > sold_at - INTERVAL 24 HOURS
