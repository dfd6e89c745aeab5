WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS partner
    FROM product_pairs
    WHERE pair_checkouts * 20 >= a_checkouts AND pair_checkouts * 20 >= b_checkouts
),
reached (origin, product_id) AS (
    SELECT product_id, product_id FROM valid_sales
    UNION
    SELECT origin, partner FROM reached JOIN links USING (product_id) WHERE origin < partner
)
SELECT
    product_id,
    family_id,
    count(*) OVER (PARTITION BY family_id) AS family_size,
    (sum(amount) OVER (PARTITION BY family_id))::DECIMAL(18, 2) AS family_revenue
FROM (SELECT product_id, min(origin) AS family_id FROM reached GROUP BY product_id)
JOIN (SELECT product_id, sum(revenue) AS amount FROM valid_sales GROUP BY ALL) USING (product_id)
