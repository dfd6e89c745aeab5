WITH RECURSIVE links AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY product_id) AS share
    FROM (
        SELECT
            unnest([product_a, product_b]) AS product_id,
            unnest([product_b, product_a]) AS partner,
            pair_checkouts AS weight
        FROM product_pairs
    )
),
nodes AS (
    SELECT product_id, count(*) AS partner_count, count(*) OVER () AS n
    FROM links
    GROUP BY product_id
),
scores (step, n, product_id, score) AS (
    SELECT 0, n, product_id, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, n, partner, 0.15 / n + 0.85 * sum(score * share)
    FROM scores
    JOIN links USING (product_id)
    WHERE step < 20
    GROUP BY step, n, partner
)
SELECT product_id, partner_count, score FROM scores JOIN nodes USING (product_id) WHERE step = 20
