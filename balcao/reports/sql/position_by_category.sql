SELECT category, price_position, count(*) AS product_count FROM price_competitiveness GROUP BY ALL
