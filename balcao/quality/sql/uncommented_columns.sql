SELECT table_name, column_name
FROM column_catalog
WHERE table_schema = 'gold'
    AND coalesce(length(comment), 0) = 0
    AND strpos(table_name, '__materialization') != 1
