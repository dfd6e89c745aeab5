WITH charts AS (
    SELECT
        region,
        date_trunc('month', sale_date)::DATE AS sale_month,
        product_id,
        product_name,
        sum(revenue)::DECIMAL(18, 2) AS revenue,
        row_number() OVER (
            PARTITION BY region, sale_month ORDER BY sum(revenue) DESC, product_id
        )::INTEGER AS revenue_rank
    FROM sales_detail
    SEMI JOIN valid_sales USING (sale_id)
    GROUP BY region, sale_month, product_id, product_name
)
SELECT this.*, earlier.revenue_rank AS previous_rank
FROM charts AS this
LEFT JOIN charts AS earlier
    ON earlier.region IS NOT DISTINCT FROM this.region
    AND earlier.product_id = this.product_id
    AND earlier.sale_month = this.sale_month - INTERVAL 1 MONTH
WHERE this.revenue_rank <= 15
