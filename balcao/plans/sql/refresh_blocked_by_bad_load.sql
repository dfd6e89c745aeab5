SELECT
    *,
    coalesce(
        last_value(if(published, candidate_rows, NULL) IGNORE NULLS)
            OVER (PARTITION BY table_name ORDER BY run_number),
        0
    ) AS visible_rows
FROM (
    SELECT
        if(load_name = 'export', 1, 2) AS run_number,
        table_name,
        cleaned_rows AS candidate_rows,
        failed_rows,
        sum(failed_rows) OVER (PARTITION BY load_name) = 0 AS published
    FROM table_verdicts
)
