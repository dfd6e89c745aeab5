-- The mean is truncated to seven places in integers, then rounded to six and to two.
SELECT
    category,
    count(*) AS product_count,
    round(
        round(
            ((sum(gap_to_avg_pct) * 10000000)::HUGEINT // nullif(count(gap_to_avg_pct), 0))
                ::DECIMAL(28, 0) * 0.0000001,
            6
        ),
        2
    )::DECIMAL(18, 2) AS avg_gap_pct
FROM price_competitiveness
GROUP BY category
