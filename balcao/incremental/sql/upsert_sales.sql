SELECT * EXCLUDE (arrived_at, is_valid, preference), arrived_at AS updated_at
FROM sale_versions
WHERE arrived_at IS NULL OR is_valid
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY arrived_at DESC, preference) = 1
