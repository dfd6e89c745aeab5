SELECT price_position, count(*) AS product_count FROM price_competitiveness GROUP BY price_position
