SELECT DISTINCT product_id, competitor, collected_at, competitor_price, current_price AS our_price
FROM quote_versions
JOIN silver_products USING (product_id)
WHERE arrived_at IS NULL AND is_valid AND suspect_price
