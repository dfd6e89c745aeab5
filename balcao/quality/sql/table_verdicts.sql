-- The cleaned, failed and warned rows of each load and table.
SELECT
    load_name,
    table_name,
    count(failed) AS cleaned_rows,
    count(*) FILTER (list_count(failed) > 0) AS failed_rows,
    count(*) FILTER (list_count(warned) > 0) AS warned_rows
FROM (
    SELECT load_name, unnest(['products', 'customers', 'sales', 'competitor_prices']) AS table_name
    FROM (VALUES ('export'), ('with_updates')) AS loads (load_name)
)
LEFT JOIN broken_rules_by_row USING (load_name, table_name)
GROUP BY load_name, table_name
