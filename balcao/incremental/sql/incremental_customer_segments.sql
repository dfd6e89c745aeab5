WITH bought AS (
    SELECT
        c.customer_id,
        count(s.customer_id) AS purchase_count,
        coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS amount,
        1 + (amount >= 17000)::INTEGER + (amount >= 22000)::INTEGER AS tier,
        ['REGULAR', 'TOP_TIER', 'VIP'] AS tiers
    FROM upsert_customers AS c
    LEFT JOIN upsert_sales AS s ON s.customer_id = c.customer_id
    GROUP BY c.customer_id
)
SELECT
    bought.customer_id,
    bought.purchase_count,
    amount AS revenue,
    tiers[tier] AS segment,
    earlier.revenue AS old_revenue,
    earlier.segment AS old_segment,
    CASE sign(tier - list_position(tiers, earlier.segment))
        WHEN 1 THEN 'UP' WHEN -1 THEN 'DOWN' WHEN 0 THEN 'SAME' ELSE 'NEW'
    END AS movement
FROM bought
LEFT JOIN customer_segments AS earlier
    ON earlier.customer_id IS NOT DISTINCT FROM bought.customer_id
