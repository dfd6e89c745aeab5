-- The preferred version of each product in the export.
SELECT * EXCLUDE (arrived_at, is_valid, preference)
FROM product_versions
WHERE arrived_at IS NULL
QUALIFY preference = min(preference) OVER (PARTITION BY product_id)
