WITH accumulated AS (
    SELECT
        customer_id,
        sale_id,
        sold_at AS reached_at,
        row_number() OVER history AS purchase_number,
        (sum(revenue) OVER history)::DECIMAL(18, 2) AS running_revenue
    FROM valid_sales
    WINDOW history AS (PARTITION BY customer_id ORDER BY sold_at, sale_id)
)
SELECT customer_id, segment, sale_id, reached_at, purchase_number, running_revenue
FROM accumulated
JOIN (VALUES ('TOP_TIER', 17000), ('VIP', 22000)) AS floors (segment, amount)
    ON running_revenue >= amount
QUALIFY purchase_number = min(purchase_number) OVER (PARTITION BY customer_id, segment)
