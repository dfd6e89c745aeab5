-- The preferred quote of each product and competitor in the export.
SELECT * EXCLUDE (arrived_at, is_valid, preference)
FROM quote_versions
WHERE arrived_at IS NULL
QUALIFY preference = min(preference) OVER (PARTITION BY product_id, competitor)
