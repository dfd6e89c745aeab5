-- The preferred version of each sale in the export.
SELECT * EXCLUDE (arrived_at, is_valid, preference)
FROM sale_versions
WHERE arrived_at IS NULL
QUALIFY preference = min(preference) OVER (PARTITION BY sale_id)
