WITH steps AS (
    SELECT * FROM table_sizes
    UNION ALL SELECT 'audit', 'full_audit', NULL, NULL
    UNION ALL SELECT 'report', unnest(['commercial', 'pricing', 'customer_success']), NULL, NULL
),
refused AS (
    SELECT table_name FROM table_verdicts WHERE load_name = 'export' AND failed_rows > 0
),
judged AS (
    SELECT
        *,
        CASE
            WHEN stage = 'bronze' THEN 'DONE'
            WHEN stage = 'silver' AND name IN (FROM refused) THEN 'FAILED'
            WHEN EXISTS (FROM refused) THEN 'SKIPPED'
            WHEN stage IN ('silver', 'gold') THEN 'DONE'
            WHEN 'FAIL' NOT IN (SELECT status FROM full_audit) THEN 'DONE'
            WHEN stage = 'audit' THEN 'FAILED'
            ELSE 'SKIPPED'
        END AS outcome
    FROM steps
)
SELECT
    stage,
    name,
    outcome AS status,
    if(outcome = 'DONE', row_count, NULL) AS row_count,
    if(outcome = 'DONE', revenue, NULL) AS revenue
FROM judged
