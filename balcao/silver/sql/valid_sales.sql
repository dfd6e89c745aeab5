-- The sales of the export whose preferred version meets every fail rule.
SELECT * EXCLUDE (arrived_at, is_valid, preference)
FROM sale_versions
WHERE arrived_at IS NULL
QUALIFY preference = min(preference) OVER (PARTITION BY sale_id) AND is_valid
