SELECT
    count(*) AS product_count,
    count(*) FILTER (price_position = 'MAIS_CARO_QUE_TODOS') AS dearest_count,
    count(*) FILTER (price_position = 'MAIS_BARATO_QUE_TODOS') AS cheapest_count,
    count(*) FILTER (has_suspect_price) AS suspect_count
FROM price_competitiveness
