-- Silver products, rebuilt from the export together with all updates.
SELECT * EXCLUDE (arrived_at, is_valid, preference) FROM product_versions WHERE preference = 1
