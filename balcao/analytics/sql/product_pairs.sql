WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS held, max(checkout) OVER () AS checkouts
    FROM checkout_items
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS pair_checkouts,
    a.held AS a_checkouts,
    b.held AS b_checkouts,
    count(*) * max(a.checkouts) / (a.held * b.held) AS lift
FROM items AS a
JOIN items AS b ON a.checkout = b.checkout AND a.product_id < b.product_id
GROUP BY product_a, product_b, a.held, b.held
HAVING pair_checkouts >= 2
