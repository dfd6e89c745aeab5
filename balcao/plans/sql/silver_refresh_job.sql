SELECT
    table_name,
    row_count AS bronze_rows,
    cleaned_rows AS silver_rows,
    failed_rows,
    warned_rows,
    CASE
        WHEN sum(failed_rows) OVER () > 0 THEN 'REFRESH_FAILED'
        WHEN 'FAIL' IN (SELECT status FROM silver_audit) THEN 'AUDIT_FAILED'
        ELSE 'SUCCEEDED'
    END AS job_status
FROM table_verdicts
JOIN table_sizes ON stage = 'bronze' AND name = table_name
WHERE load_name = 'export'
