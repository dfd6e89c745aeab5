SELECT
    if(stage = 'silver', 'silver_' || name, name) AS table_name,
    if(stage = 'silver', 1, 2) AS built_in_attempt,
    row_count,
    revenue
FROM table_sizes
WHERE stage != 'bronze'
