SELECT
    *,
    round(
        (((competitor_price - previous_price) * 100)::BIGINT * 100000
            // (previous_price * 100)::BIGINT) * 0.001,
        2
    )::DECIMAL(18, 2) AS change_pct
FROM (
    SELECT
        *,
        lag(collected_at) OVER series AS previous_at,
        lag(competitor_price) OVER series AS previous_price
    FROM quote_history
    WINDOW series AS (PARTITION BY product_id, competitor ORDER BY collected_at)
)
WHERE competitor_price != previous_price
