SELECT
    arrived_at,
    count(*) AS row_count,
    count(*) FILTER (NOT is_valid) AS failed_rows,
    count(*) FILTER (NOT product_registered) AS unregistered_rows,
    count(*) FILTER (sold_before_listing) AS before_listing_rows,
    if(failed_rows = 0 AND unregistered_rows * 100 < row_count, 'PASS', 'FAIL') AS status
FROM sale_versions
WHERE arrived_at IS NOT NULL
GROUP BY arrived_at
