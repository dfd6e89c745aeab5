SELECT * EXCLUDE (arrived_at, is_valid, preference)
FROM quote_versions
WHERE arrived_at IS NULL OR is_valid
QUALIFY preference = min(preference) OVER (PARTITION BY product_id, competitor)
