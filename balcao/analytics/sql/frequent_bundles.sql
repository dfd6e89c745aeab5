-- Every subset of up to five products of every checkout is listed, and then counted.
WITH RECURSIVE subsets (checkout, members) AS (
    SELECT checkout, [product_id] FROM checkout_items
    UNION ALL
    SELECT checkout, list_append(members, product_id)
    FROM subsets
    JOIN checkout_items USING (checkout)
    WHERE len(members) < 5 AND product_id > members[-1]
)
SELECT
    array_to_string(members, ',') AS bundle,
    len(members)::INTEGER AS bundle_size,
    count(*) AS checkout_count
FROM subsets
WHERE len(members) >= 3
GROUP BY members
HAVING checkout_count >= 5
