-- The preferred version of each customer in the export.
SELECT * EXCLUDE (arrived_at, is_valid, preference)
FROM customer_versions
WHERE arrived_at IS NULL
QUALIFY preference = min(preference) OVER (PARTITION BY customer_id)
