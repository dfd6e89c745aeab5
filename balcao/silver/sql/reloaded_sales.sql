-- Silver sales, rebuilt from the export together with all updates.
SELECT
    sale_versions.* EXCLUDE (arrived_at, is_valid, preference) REPLACE (
        created_at IS NOT NULL AS product_registered,
        created_at IS NOT NULL AND sold_at < created_at AS sold_before_listing
    )
FROM sale_versions
LEFT JOIN reloaded_products USING (product_id)
WHERE preference = 1
