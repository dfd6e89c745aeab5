SELECT
    sum(revenue)::DECIMAL(18, 2) AS total_revenue,
    sum(1)::BIGINT AS sale_count,
    sum(if(channel = 'ecommerce', 1, 0))::BIGINT AS online_sales,
    sum(if(channel = 'loja_fisica', 1, 0))::BIGINT AS store_sales
FROM silver_sales
